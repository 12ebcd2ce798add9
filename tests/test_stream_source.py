"""The scored-log stream source: positions, closed and half-open ranges, restarts and options."""

import json
import os
import sys
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from record_bridge.sources.sorted_sets import SortedSets


def write_log(folder, name, rows):
    table = pa.table({"key": [r[0] for r in rows], "member": [r[1] for r in rows], "score": [float(r[2]) for r in rows]})
    pq.write_table(table, os.path.join(folder, name + ".parquet"))


def read_output(spark, out):
    return spark.read.schema("key string, member string, score double, run int").option("recursiveFileLookup", "true").parquet(out)


def test_a_hot_sorted_set_is_cut_into_even_slices(tmp_path):
    members = [[f"m{k}", 1.795e12 + k // 2] for k in range(10_000)]
    (tmp_path / "sets.json").write_text(json.dumps({"k": members}))
    store = SortedSets({"fakedata": str(tmp_path / "sets.json"), "rowsperpartition": "1000", "rowsperpage": "64"}, fake_client)
    sizes = [sum(b.num_rows for b in store.read(part)) for part in store.plan(0.0, True, 1.795e12 + 5000)]
    assert sum(sizes) == 10_000 and len(sizes) == 10 and max(sizes) < 1100


def test_many_tasks_read_a_large_set_and_no_command_skips_more_than_one_slice(tmp_path):
    (tmp_path / "sets.json").write_text(json.dumps({"k": [[f"m{k}", k] for k in range(450_000)]}))
    store = SortedSets({"fakedata": str(tmp_path / "sets.json")}, fake_client)
    skipped, find = [], store.client.zrangebyscore
    store.client.zrangebyscore = lambda *a, start=0, **b: skipped.append(start) or find(*a, start=start, **b)
    assert len(store.plan(0.0, True, 449_999.0)) == 5
    assert max(skipped) < 100_000


def test_small_sets_share_a_task_and_other_types_of_key_are_left_alone(tmp_path):
    sets = {f"rate:{k}": [[f"m{i}", i] for i in range(5)] for k in range(40)}
    (tmp_path / "sets.json").write_text(json.dumps({**sets, "greeting": "a plain string"}))
    store = SortedSets({"fakedata": str(tmp_path / "sets.json"), "rowsperpartition": "100"}, fake_client)
    parts = store.plan(0.0, True, 10.0)
    assert [sum(b.num_rows for b in store.read(part)) for part in parts] == [100, 100]


def test_pages_go_on_within_tied_scores(tmp_path):
    # made-up set: more members share a score than a page holds
    members = [[f"m{k:03}", float(k >= 100)] for k in range(150)]
    (tmp_path / "sets.json").write_text(json.dumps({"k": members}))
    store = SortedSets({"fakedata": str(tmp_path / "sets.json"), "rowsperpage": "7"}, fake_client)
    batches = list(store.read(store.plan(0.0, True, 1.0)[0]))
    assert max(b.num_rows for b in batches) <= 7
    assert [m for b in batches for m in b.column("member").to_pylist()] == [m for m, _ in members]


class FakeSortedSets:
    """A stand-in for a Redis client over sorted sets kept in a file (test data made up here)."""

    def __init__(self, path):
        self.sets = json.load(open(path))

    def scan_iter(self, match=None, _type=None):
        import fnmatch

        return [k for k, v in self.sets.items()
                if fnmatch.fnmatchcase(k, match.replace("\\", "")) and (_type is None or isinstance(v, list) == (_type == "zset"))]

    def _range(self, key, low, high):
        if not isinstance(self.sets[key], list):
            raise TypeError("WRONGTYPE Operation against a key holding the wrong kind of value")

        def bound(v):
            return float(str(v).lstrip("(")), str(v).startswith("(")

        (lo, lo_x), (hi, hi_x) = bound(low), bound(high)
        out = [(m, s) for m, s in self.sets[key] if (s > lo if lo_x else s >= lo) and (s < hi if hi_x else s <= hi)]
        return sorted(out, key=lambda p: p[1])

    def zrangebyscore(self, key, low, high, start=0, num=None, withscores=True):
        out = self._range(key, low, high)
        return out[start : start + num] if num else out

    def zcount(self, key, low, high):
        return len(self._range(key, low, high))

    def zrevrangebyscore(self, key, high, low, start=0, num=None, withscores=True):
        out = list(reversed(self._range(key, low, high)))
        return out[start : start + num] if num else out


def fake_client(options):
    return FakeSortedSets(options["fakedata"])


cloudpickle.register_pickle_by_value(sys.modules[__name__])
