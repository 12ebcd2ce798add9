"""Stream source over live sorted sets: their members, read in score order.

The stream position is a score. Each micro-batch reads the members of sorted
sets whose keys match a glob and whose scores lie between the committed
position and the highest score present. Spark keeps the position in the
query's checkpoint, so a restarted query resumes where it stopped and never
reads a member scored below that position again, even if it arrives late.
Closed and half-open ranges mean what they do in
:mod:`record_bridge.sources.score_ranges`.

The store is reached only through a client, which a factory makes from the
options: an object with ``scan_iter``, ``zcount``, ``zrevrangebyscore`` and
``zrangebyscore`` as in common Redis clients. A shared store also holds keys of
other types, so sorted sets alone are listed, and other applications' members,
which need not be text.

Options: ``keyPattern`` (glob, ``*`` is any run of characters, default ``*``),
``startScore`` (default ``0``), ``ranges`` (``closed`` or ``half_open``),
``rowsPerPartition`` and ``rowsPerPage``. Offsets carry the full double score.
Members are assumed never to move to a lower score after they were read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

FORMAT = "sorted_sets"
RAW_SCHEMA = "key string, member string, score double"


def _glob_to_redis(pattern: str) -> str:
    return "".join("\\" + ch if ch in "?[]\\" else ch for ch in pattern)


def _text(value) -> str:
    return value.decode("utf-8", "replace") if isinstance(value, bytes) else value


@dataclass(frozen=True)
class Position:
    """A stream position: a score, whether a range starting there includes it, and whether
    it came from the data (the start position never does, so a log whose members all sit at
    the start score still yields a first batch). In closed ranges it also has the number of
    members at the score: when it changes, that score is read again."""

    score: float
    inclusive: bool
    started: bool = True
    members: int = 0

    def to_offset(self) -> dict:
        return {"score": repr(float(self.score)), "inclusive": self.inclusive, "started": self.started,
                "members": self.members}

    @staticmethod
    def of(offset: dict) -> "Position":
        return Position(float(offset["score"]), bool(offset["inclusive"]), bool(offset.get("started", True)),
                        int(offset.get("members", 0)))


@dataclass(frozen=True)
class KeySlice:
    key: str
    low: float
    low_inclusive: bool
    high: float


@dataclass(frozen=True)
class Slices(InputPartition):
    """What one task reads: a slice of a large set, or several small sets."""

    slices: tuple[KeySlice, ...]


class SortedSets:
    """The sorted sets of one store, as a scored log.

    A set with more than ``rowsPerPartition`` members in the batch's range is
    cut at the scores of evenly spaced members, so several tasks read a hot
    key. Small sets share a task. A task holds one page of members at a time.
    """

    def __init__(self, options: dict, client_factory):
        self.client = client_factory(options)
        self.pattern = options.get("keypattern", "*")
        self.rows_per_partition = int(options.get("rowsperpartition", 100_000))
        self.rows_per_page = int(options.get("rowsperpage", 10_000))

    def _keys(self) -> list[str]:
        found = self.client.scan_iter(match=_glob_to_redis(self.pattern), _type="zset")
        return sorted({_text(key) for key in found})  # a scan may return a key twice

    def max_score(self, at_least: float) -> float | None:
        tops = [self.client.zrevrangebyscore(key, "+inf", repr(at_least), start=0, num=1, withscores=True) for key in self._keys()]
        return max((float(top[0][1]) for top in tops if top), default=None)

    def members_at(self, top: float) -> int:
        """How many members of the matching keys have ``top``, the highest score."""
        return sum(int(self.client.zcount(key, repr(top), repr(top))) for key in self._keys())

    def _cut(self, key: str, members: int, low: float, low_inclusive: bool, high: float) -> list[KeySlice]:
        """Even slices, each looked for from the end of the one before: a store walks over the members it skips."""
        pieces = -(-members // self.rows_per_partition)
        slices = []
        for _ in range(pieces - 1):
            bound = repr(low) if low_inclusive else "(" + repr(low)
            last = self.client.zrangebyscore(key, bound, repr(high), start=-(-members // pieces) - 1, num=1, withscores=True)
            if not last or float(last[0][1]) == high:
                break
            slices.append(KeySlice(key, low, low_inclusive, float(last[0][1])))
            low, low_inclusive = slices[-1].high, False
        return [*slices, KeySlice(key, low, low_inclusive, high)]

    def plan(self, low: float, low_inclusive: bool, high: float) -> list[Slices]:
        parts, small, waiting = [], [], 0
        bound = repr(low) if low_inclusive else "(" + repr(low)
        for key in self._keys():
            members = int(self.client.zcount(key, bound, repr(high)))
            if members > self.rows_per_partition:
                parts += [Slices((piece,)) for piece in self._cut(key, members, low, low_inclusive, high)]
            elif members:
                if waiting + members > self.rows_per_partition:
                    parts.append(Slices(tuple(small)))
                    small, waiting = [], 0
                small.append(KeySlice(key, low, low_inclusive, high))
                waiting += members
        return parts + ([Slices(tuple(small))] if small else [])

    def _pages(self, part: KeySlice):
        """The slice's members, a page at a time, each page going on at the last one's highest score."""
        low = repr(part.low) if part.low_inclusive else "(" + repr(part.low)
        last, seen = None, set()  # the members already read at the last score
        while True:
            page = self.client.zrangebyscore(part.key, low, repr(part.high), start=len(seen), num=self.rows_per_page, withscores=True)
            new = [(m, float(s)) for m, s in page if not (float(s) == last and m in seen)]
            if new:
                yield new
            if len(page) < self.rows_per_page:
                return
            if float(page[-1][1]) != last:
                last, seen = float(page[-1][1]), set()
            seen |= {m for m, s in page if float(s) == last}
            low = repr(last)

    def read(self, part: Slices):
        import pyarrow as pa

        schema = pa.schema([("key", pa.string()), ("member", pa.string()), ("score", pa.float64())])
        for piece in part.slices:
            for page in self._pages(piece):
                columns = {"key": [piece.key] * len(page), "member": [_text(m) for m, _ in page], "score": [s for _, s in page]}
                yield pa.RecordBatch.from_pydict(columns, schema=schema)


class SortedSetReader(DataSourceStreamReader):
    def __init__(self, options: dict, client_factory):
        self.options = {str(k).lower(): v for k, v in dict(options).items()}  # Spark passes names case-insensitively
        self.client_factory = client_factory
        self.start = float(self.options.get("startscore", "0"))
        ranges = self.options.get("ranges", "closed")
        if ranges not in ("closed", "half_open"):
            raise ValueError("ranges must be 'closed' or 'half_open'")
        self.closed = ranges == "closed"
        self.committed: Position | None = None
        self._store = None

    @property
    def store(self) -> SortedSets:
        if self._store is None:
            self._store = SortedSets(self.options, self.client_factory)
        return self._store

    def initialOffset(self) -> dict:
        return Position(self.start, True, started=False).to_offset()

    def latestOffset(self) -> dict:
        floor = self.committed.score if self.committed else self.start
        top = self.store.max_score(floor)
        if top is None:
            return (self.committed or Position(self.start, True, started=False)).to_offset()
        if not self.closed:
            return Position(top, False).to_offset()
        return Position(top, True, True, self.store.members_at(top)).to_offset()

    def partitions(self, start: dict, end: dict):
        lo, hi = Position.of(start), Position.of(end)
        return self.store.plan(lo.score, lo.inclusive, hi.score)

    def read(self, partition):
        return self.store.read(partition)

    def commit(self, end: dict) -> None:
        self.committed = Position.of(end)


def source_with(client_factory) -> type[DataSource]:
    """The ``sorted_sets`` stream format with its client from ``client_factory(options)``.

    The factory travels with the pickled source, so it need not be importable
    where the stream is planned.
    """

    class SortedSetSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return FORMAT

        def schema(self) -> str:
            return RAW_SCHEMA

        def streamReader(self, schema) -> DataSourceStreamReader:
            return SortedSetReader(self.options, client_factory)

    return SortedSetSource
