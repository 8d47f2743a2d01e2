import math
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from clipwise import schemas
from clipwise.session import create_local_dataframe
from clipwise.sources import csv_files
from tests.comparing import assert_same_rows

SPARK_ERRORS = (PySparkException, Py4JJavaError)
IDS = st.integers(-(2**63), 2**63 - 1)
LOG_ROWS = st.tuples(
    IDS,
    IDS,
    st.none() | IDS,
    st.none()
    | st.text().filter(lambda text: text != "null")
    | st.text(' ,"\\\r\n\0#a'),
    st.none() | st.integers(-(2**31), 2**31 - 1),
    st.none() | st.dates(),
    st.none() | st.dates(),
)


def read_output_lines(output_dir):
    return sorted(
        line
        for part in output_dir.glob("part-*")
        for line in part.read_text().splitlines()
    )


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(rows=st.lists(LOG_ROWS, min_size=20, max_size=60))
def test_coupon_log_round_trip(spark, tmp_path_factory, rows):
    path = str(tmp_path_factory.mktemp("log"))
    log_df = create_local_dataframe(spark, rows, schemas.LOG)
    csv_files.write_headerless_csv(log_df, path, schemas.LOG)
    assert_same_rows(
        csv_files.read_coupon_log(spark, path, multiline=True).toArrow(),
        log_df.toArrow(),
    )


@pytest.mark.parametrize("multiline", [False, True])
def test_reads_external_csv_with_unquoted_empty_strings_and_crlf(
    spark, tmp_path, multiline
):
    (tmp_path / "log.csv").write_bytes(
        b"1,2,3,,4,20160101,null\r\n1,2,null,null,null,null,20160102\r\n"
    )
    rows = csv_files.read_coupon_log(spark, str(tmp_path), multiline).collect()
    assert [row.discount_rate for row in rows] == ["", None]


@pytest.mark.parametrize(
    ("text", "is_split"), [(' a "b",\r\\', True), ("", True), ("a\nb", False)]
)
def test_large_feature_file_is_splittable_unless_multiline(
    spark, tmp_path, monkeypatch, text, is_split
):
    partial_rows = [
        {"user_id": i, "merchant_id": 1, "discount_rate": text} for i in range(200)
    ]
    rows = [[row.get(name) for name in schemas.SCORING.names] for row in partial_rows]
    df = create_local_dataframe(spark, rows, schemas.SCORING)
    csv_files.write_feature_table(df.coalesce(1), str(tmp_path), "scoring")
    monkeypatch.setattr(csv_files, "_LARGE_FILE_BYTES", 10_000)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 10_000)
    actual_df = csv_files.read_feature_table(session, str(tmp_path), "scoring")
    assert (actual_df.rdd.getNumPartitions() > 1) == is_split
    assert_same_rows(actual_df.toArrow(), df.toArrow())


def test_submission_preserves_integer_ids_and_score_precision(spark, tmp_path):
    rows = [(2**60 + 1, None, date(2016, 7, 1), 0.1 + 0.2), (1, 2, None, 1e-300)]
    csv_files.write_submission(
        create_local_dataframe(spark, rows, schemas.SUBMISSION), str(tmp_path)
    )
    assert (
        read_output_lines(tmp_path)[1]
        == "1152921504606846977,null,20160701,0.30000000000000004"
    )
    assert set(csv_files.read_submission(spark, str(tmp_path)).collect()) == set(rows)


def test_csv_with_header_round_trip(spark, small_dir, tmp_path):
    pool_df = spark.read.parquet(f"{small_dir}/experiment_pool.parquet")
    non_finite_df = pool_df.limit(1).selectExpr(
        "* EXCEPT (x15, x16)", "double('nan') x15", "double('-inf') x16"
    )
    df = pool_df.unionByName(non_finite_df)
    csv_files.write_csv_with_header(df, str(tmp_path))
    expected_df = df.withColumns(
        {name: df[name].cast("double") for name in schemas.DAY_GAP_COLUMNS}
    )
    actual_df = csv_files.read_csv_with_header(spark, str(tmp_path))
    assert_same_rows(actual_df.toArrow(), expected_df.toArrow(), tolerance=0)


def test_derives_schema_from_header_and_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("basket size,label,客流.avg,user_id\ninf,1,n/a,7\n")
    row = csv_files.read_csv_with_header(spark, str(tmp_path)).first()
    assert row.asDict() == {
        "basket size": math.inf,
        "label": 1,
        "客流.avg": None,
        "user_id": 7,
    }
    (tmp_path / "b.csv").write_text("user_id,label,客流.avg,basket size\n1,1,2,3\n")
    with pytest.raises(SPARK_ERRORS):
        csv_files.read_csv_with_header(spark, str(tmp_path)).collect()
