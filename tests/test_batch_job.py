"""The batch job end to end on CSV files, and conservation of counts."""

import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from record_bridge.operators import adapt_and_split, branch_decoder, init_envelope, insurance_resolver
from record_bridge.plans.batch import Delivery, batch_translation_job, read_outputs
from record_bridge.sources.csv import conform_insurers, conform_legacy_records


def write(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_leading_zeros_survive_csv_loads(spark):
    base = tempfile.mkdtemp(prefix="run-")
    # made-up files whose codes are all digits: inference would strip the zeros
    write(f"{base}/records.csv", "insuranceId,branchCode\n7,0042\n")
    write(f"{base}/branches.csv", "country,code,legalName,town\nFR,0042,b,t\n")
    write(f"{base}/insurers.csv", "id,companyName\n007,X\n")
    url = f"file://{base}/posts"
    batch_translation_job(
        spark, extract_path=f"{base}/records.csv", insurers_path=f"{base}/insurers.csv",
        branches_path=f"{base}/branches.csv", dead_letter_path=f"{base}/dead", delivery=Delivery(url),
    )
    rows = read_outputs(spark, f"{base}/dead", url).collect()
    assert [(r.outcome, r.code, r.id) for r in rows] == [("document", "0042", 7)]


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.tuples(st.sampled_from(["a", "b", "c", None, " a"]), st.sampled_from(["1", "2", "3", "x", None])), max_size=30),
    st.sets(st.sampled_from(["a", "b", "c"])),
    st.sets(st.sampled_from(["1", "2", "3"])),
)
def test_counts_are_conserved_with_unique_keys(spark, rows, codes, ids):
    # made-up records and lookups with unique keys
    recs = init_envelope(conform_legacy_records(spark.createDataFrame(rows, "branchCode string, insuranceId string")))
    br = spark.createDataFrame([(c, "n", "t", "k") for c in sorted(codes)], "code string, legalName string, town string, country string")
    ins = conform_insurers(spark.createDataFrame([(i, "n") for i in sorted(ids)], "id string, companyName string"))
    split = adapt_and_split(recs, [insurance_resolver(ins), branch_decoder(br)])
    assert split.documents.count() + split.dead_letters.count() == len(rows)


def test_command_line_batch_run(spark):
    from record_bridge.__main__ import main

    base = tempfile.mkdtemp(prefix="run-")
    # made-up one-row files
    write(f"{base}/records.csv", "branchCode,insuranceId\n1234,1\n9,9\n")
    write(f"{base}/branches.csv", "code,legalName,town,country\n1234,b,t,c\n")
    write(f"{base}/insurers.csv", "id,companyName\n1,ING\n")
    url = f"file://{base}/posts"
    assert main(["batch", "--extracts", f"{base}/records.csv", "--insurers", f"{base}/insurers.csv",
                 "--branches", f"{base}/branches.csv", "--dead-letters", f"{base}/dead", "--url", url]) == 0
    rows = read_outputs(spark, f"{base}/dead", url).collect()
    assert sorted(r.outcome for r in rows) == ["dead_letter", "document"]
