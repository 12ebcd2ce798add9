"""Delivery and dead-letter sinks: ordering, refusal to overwrite, retries and failure."""

import os
import sys
import tempfile

import pytest
from pyspark import cloudpickle
from record_bridge.operators import branch_decoder, init_envelope, insurance_resolver
from record_bridge.plans.batch import Delivery, translate_and_deliver
from record_bridge.sources.csv import conform_insurers, conform_legacy_records

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FlakyTransport:
    """Answers 503 to the first two POSTs of each body, then records it (a stand-in service)."""

    def __init__(self, url, timeout):
        self.folder = url
        self.seen = {}

    def post(self, body, content_type):
        assert content_type == "application/json"
        n = self.seen.get(body, 0)
        self.seen[body] = n + 1
        if n < 2:
            return 503
        with open(os.path.join(self.folder, f"ok-{os.getpid()}-{id(self)}.txt"), "a", encoding="utf-8") as f:
            f.write(body.decode() + "\n")
        return 201

    def close(self):
        pass


class DownTransport:
    """Always answers 500 (a stand-in for a failing service)."""

    def __init__(self, url, timeout):
        pass

    def post(self, body, content_type):
        return 500

    def close(self):
        pass


def bodies(spark, n=5):
    return spark.createDataFrame([(f'{{"n":{i}}}',) for i in range(n)], "body string")


def _senders(url):
    return {name.rsplit("-", 1)[1] for name in os.listdir(url[len("file://"):]) if not name.startswith(".")}


def _envelopes(spark):
    raw = spark.createDataFrame([("1", "1"), ("2", "9")], "branchCode string, insuranceId string")
    return init_envelope(conform_legacy_records(raw))


def _chain(spark):
    ins = conform_insurers(spark.createDataFrame([("1", "A")], "id string, companyName string"))
    br = spark.createDataFrame([("1", "b", None, "c")], "code string, legalName string, town string, country string")
    return [insurance_resolver(ins), branch_decoder(br)]


def test_existing_dead_letter_folder_stops_before_any_post(spark):
    base = tempfile.mkdtemp(prefix="run-")
    dead = os.path.join(base, "dead")
    os.makedirs(dead)
    posts = os.path.join(base, "posts")
    with pytest.raises(Exception, match="already exists"):
        translate_and_deliver(_envelopes(spark), _chain(spark), dead_letter_path=dead, delivery=Delivery("file://" + posts))
    assert not os.path.exists(posts)
    assert os.listdir(dead) == []


def test_unknown_stage_is_refused(spark):
    base = tempfile.mkdtemp(prefix="run-")
    with pytest.raises(ValueError, match="stage must be"):
        translate_and_deliver(_envelopes(spark), _chain(spark), dead_letter_path=base + "/dead",
                              delivery=Delivery("file://" + base + "/posts"), stage="twice")
