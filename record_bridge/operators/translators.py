"""Translators: described table functions from envelopes to envelopes.

A lookup translator left-joins the envelopes with a dimension. A hit fills the
slot; a miss leaves it as it was and appends the translator's description to
the error list. Nothing is dropped and nothing short-circuits: a chain runs
every translator on every row, so a rejected record keeps its input, whatever
did resolve, and every reason it failed.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from record_bridge.functions.text import trim_ascii
from record_bridge.model import ADMINISTRATIVE, BRANCH_ERROR, INSURANCE_ERROR, EnvelopeModel
from record_bridge.operators.envelope import (
    _quoted,
    append_error,
    error_entry,
    filter_errors,
    filter_successes,
    project_document,
)
from record_bridge.operators.joins import (
    DEFAULT_LIMIT,
    DEFAULT_SALT,
    DRAWN,
    BroadcastLimit,
    SaltPolicy,
    as_of_now,
    bounded_size,
    draw_salt,
    hot_keys,
    hot_keys_of,
    salted_left_join,
)

_names = itertools.count()


class Lookup:
    """The join behind a lookup translator.

    How to join is chosen once, from the dimension's size. Hot keys belong to the translated records:
    a chain finds them anew for every table, and so for every micro-batch of a stream.
    """

    def __init__(self, side: DataFrame, key_column: str, record_key: Callable[[], Column], slot: str, from_slot: str | None,
                 strategy: str, limit: BroadcastLimit, salt: SaltPolicy):
        self.side, self.key_column, self.record_key = side, key_column, record_key
        self.slot, self.from_slot = slot, from_slot
        self.strategy, self.limit, self.salt = strategy, limit, salt
        self._copied = False

    def keep_rows(self) -> None:
        """Go on with a copy of the dimension as it is now: a running stream must not see later changes."""
        if not self._copied:
            self.side, self._copied = as_of_now(self.side), True

    @cached_property
    def method(self) -> str:
        if self.strategy not in ("auto", "broadcast"):
            return self.strategy
        if bounded_size(self.side, self.limit) is not None:
            return "broadcast"
        if self.strategy == "broadcast":
            raise ValueError(f"dimension exceeds the broadcast limit {self.limit}")
        return "salted"

    def join(self, env: DataFrame, hot: list | None) -> DataFrame:
        """``env`` with the lookup's columns; without ``hot``, the keys to salt are found in ``env`` itself."""
        if env.isStreaming:
            self.keep_rows()
        if self.method == "broadcast":
            return env.join(F.broadcast(self.side), self.record_key() == F.col(self.key_column), "left")
        if self.method != "salted" or env.isStreaming:  # a streaming table can't be sampled
            hot = []
        elif hot is None:
            hot = hot_keys(env, self.record_key(), self.salt)
        # Null keys never match; spreading them keeps them off a single reducer.
        return salted_left_join(env, self.side, self.record_key(), self.key_column, hot, self.salt)


@dataclass(frozen=True)
class Translator:
    """A described business rule applied to a whole envelope table."""

    description: str
    translate: Callable[..., DataFrame]
    model: EnvelopeModel = ADMINISTRATIVE
    # For lookups: their join. Its ``translate`` also takes the hot keys that a chain found.
    lookup: Lookup | None = None
    # Makes the same rule for only those envelopes that meet a condition.
    restrict: Callable[[Column], "Translator"] | None = None

    def __call__(self, env: DataFrame, hot: list | None = None) -> DataFrame:
        out = self.translate(env, hot) if self.lookup else self.translate(env)
        expected = self.model.envelope_schema
        for field in expected:
            if field.name not in out.columns:
                raise TypeError(f"translator {self.description!r} returned no {field.name!r} column")
            got = out.schema[field.name].dataType
            if got.simpleString() != field.dataType.simpleString():
                raise TypeError(
                    f"translator {self.description!r} changed {field.name!r} to {got.simpleString()}, "
                    f"expected {field.dataType.simpleString()}"
                )
        return out

    def only_where(self, condition: Column) -> "Translator":
        """This rule for envelopes where ``condition`` holds; the others pass unchanged, in the same read of the table."""
        if self.restrict is None:
            raise TypeError(f"translator {self.description!r} takes no condition; build it as a lookup or a rule")
        return self.restrict(F.coalesce(condition, F.lit(False)))


def lookup_translator(
    description: str,
    dimension: DataFrame,
    *,
    record_field: str,
    dimension_key: str,
    slot: str,
    from_slot: str | None = None,
    where: Column | None = None,
    model: EnvelopeModel = ADMINISTRATIVE,
    strategy: str = "auto",
    limit: BroadcastLimit = DEFAULT_LIMIT,
    salt: SaltPolicy = DEFAULT_SALT,
) -> Translator:
    """Left equi-join lookup of ``record_field`` against ``dimension_key`` into ``slot``.

    The key is a field of the input record or, with ``from_slot``, of an
    entity that an earlier lookup found; while that slot is empty the lookup
    misses. With ``where``, only envelopes meeting the condition are looked
    up, and the others get neither a hit nor an error.

    Equality is plain SQL equality: a null on either side never matches. A
    record matching k dimension rows gives k envelopes (duplicate keys fan
    out). The slot struct is built before the join, so a hit on a dimension
    row whose fields are all null still counts as a hit.

    ``strategy``: ``auto`` broadcasts a dimension proven small and salts hot
    keys of a larger one; ``broadcast`` insists on broadcasting (within
    ``limit``); ``salted`` always salts; ``shuffle`` salts no hot key. Every
    shuffle join spreads the records with a null key, which never match.
    """
    if strategy not in ("auto", "broadcast", "shuffle", "salted"):
        raise ValueError(f"unknown join strategy {strategy!r}")
    source, source_schema = (from_slot, model.slot(from_slot).schema) if from_slot else (model.input_column, model.input_schema)
    record_type, key_type = source_schema[record_field].dataType, dimension.schema[dimension_key].dataType
    if key_type.simpleString() != record_type.simpleString():
        raise TypeError(
            f"lookup key {dimension_key!r} is {key_type.simpleString()} but {record_field!r} is "
            f"{record_type.simpleString()}; conform the dimension first"
        )
    n = next(_names)
    key_col, hit_col = f"__lookup_key_{n}", f"__lookup_hit_{n}"
    hit = F.struct(*[_quoted(f.name).cast(f.dataType).alias(f.name) for f in model.slot(slot).schema])
    side = dimension.select(_quoted(dimension_key).alias(key_col), hit.alias(hit_col)).where(F.col(key_col).isNotNull())

    def record_key() -> Column:
        key = _quoted(source)[record_field]
        return key if where is None else F.when(where, key)

    lookup = Lookup(side, key_col, record_key, slot, from_slot, strategy, limit, salt)

    def translate(env: DataFrame, hot: list | None = None) -> DataFrame:
        joined = lookup.join(env, hot)
        missed = F.col(hit_col).isNull() if where is None else F.col(hit_col).isNull() & where
        errors = F.col(model.errors_column)
        cols = []
        for c in env.columns:
            if c == slot:
                cols.append(F.coalesce(F.col(hit_col), F.col(slot)).alias(slot))
            elif c == model.errors_column:
                cols.append(F.when(missed, F.concat(errors, error_entry(description, model))).otherwise(errors).alias(c))
            else:
                cols.append(_quoted(c))
        return joined.select(*cols)

    def restrict(condition: Column) -> Translator:
        return lookup_translator(
            description, dimension, record_field=record_field, dimension_key=dimension_key, slot=slot, from_slot=from_slot,
            where=condition if where is None else where & condition, model=model, strategy=strategy, limit=limit, salt=salt,
        )

    return Translator(description, translate, model, lookup, restrict)


def rule_translator(description: str, failed: Callable[[], Column], model: EnvelopeModel = ADMINISTRATIVE) -> Translator:
    """A validation rule: rows where ``failed()`` holds get ``description`` appended; nothing else changes."""

    def restrict(condition: Column) -> Translator:
        return rule_translator(description, lambda: failed() & condition, model)

    return Translator(description, lambda env: append_error(env, failed(), description, model), model, restrict=restrict)


def insurance_resolver(insurers: DataFrame, **join_options) -> Translator:
    """Insurer lookup by integer id into the ``insurance`` slot; ``insurers`` must be conformed."""
    return lookup_translator(
        INSURANCE_ERROR, insurers, record_field="insuranceId", dimension_key="id", slot="insurance", **join_options
    )


def branch_decoder(branches: DataFrame, **join_options) -> Translator:
    """Branch lookup by exact code text into the ``branch`` slot: no trimming, case folding or padding."""
    return lookup_translator(
        BRANCH_ERROR, branches, record_field="branchCode", dimension_key="code", slot="branch", **join_options
    )


# Description of the sample validation rule on branch codes.
BRANCH_CODE_RULE = "Translator responsible for validating the branch code"


def branch_code_present_rule() -> Translator:
    """Fails records whose branch code is null or empty after trimming ASCII white space."""
    code = F.col(f"{ADMINISTRATIVE.input_column}.branchCode")
    return rule_translator(BRANCH_CODE_RULE, lambda: code.isNull() | (trim_ascii(code) == ""))


def _fillers(translators: Sequence[Translator], slot: str) -> list[Translator]:
    """The translators that a key in ``slot`` depends on, in order: other lookups can't change it."""
    needed, found = {slot}, []
    for t in reversed(translators):
        if t.lookup is None or t.lookup.slot in needed:
            found.append(t)
            if t.lookup is not None and t.lookup.from_slot:
                needed.add(t.lookup.from_slot)
    return found[::-1]


def _chain_hot_keys(env: DataFrame, translators: Sequence[Translator]) -> dict[int, list]:
    """The hot keys of each salted lookup of a chain, by the translator's identity.

    No translator changes the input record, so keys taken from it are counted
    in one pass over a sample of the first envelopes. A key taken from a slot
    exists only once that slot is filled: a sample goes through the lookups
    that fill it, and the keys are counted behind them.
    """
    salted = [t for t in translators if t.lookup is not None and t.lookup.method == "salted"]
    found: dict[int, list] = {}
    by_policy: dict[SaltPolicy, list[Translator]] = {}
    for t in salted:
        if t.lookup.from_slot is None:
            by_policy.setdefault(t.lookup.salt, []).append(t)
    for policy, group in by_policy.items():
        for t, keys in zip(group, hot_keys_of(env, [t.lookup.record_key() for t in group], policy)):
            found[id(t)] = keys
    for t in salted:
        if t.lookup.from_slot is not None:
            policy = t.lookup.salt
            sample = draw_salt(env.sample(fraction=policy.sample_fraction, seed=policy.seed))
            for earlier in _fillers(translators[: translators.index(t)], t.lookup.from_slot):
                sample = earlier(sample, found.get(id(earlier)))
            found[id(t)] = hot_keys(sample, t.lookup.record_key(), replace(policy, sample_fraction=1.0))
    return found


def translator_chain(translators: Sequence[Translator]) -> Callable[[DataFrame], DataFrame]:
    """Compose translators left to right into one lazy plan; an empty chain is an error."""
    if not translators:
        raise ValueError("a translator chain needs at least one translator")

    def run(env: DataFrame) -> DataFrame:
        hot = {} if env.isStreaming else _chain_hot_keys(env, translators)
        env = draw_salt(env)
        for t in translators:
            env = t(env, hot.get(id(t)))
        return env.drop(DRAWN)

    return run


class Split(NamedTuple):
    """Result of a translation: the chained envelopes and their two disjoint outputs."""

    envelopes: DataFrame
    documents: DataFrame
    dead_letters: DataFrame


def adapt_and_split(
    env: DataFrame, translators: Sequence[Translator], model: EnvelopeModel = ADMINISTRATIVE, keep: Sequence[str] = ()
) -> Split:
    """Run the chain and route each envelope to exactly one of documents and dead letters."""
    chained = translator_chain(translators)(env)
    return Split(chained, project_document(filter_successes(chained, model), model, keep), filter_errors(chained, model))
