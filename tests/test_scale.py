"""Test query plan properties that must hold for large and skewed data."""

from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import spark_partition_id

from loadbay import DelimitedSource
from loadbay.operators import hierarchy
from loadbay.operators.changes import find_duplicate_files
from loadbay.operators.hierarchy import find_root_ancestors
from loadbay.operators.joins import MAX_BROADCAST_BYTES_KEY, join_lookup, filter_by_keys
from loadbay.operators.naming import name_source_columns
from loadbay.operators.ordering import with_row_number
from loadbay.payer import feeds
from loadbay.plans.load import run_sql
from loadbay.sources.delimited import file_headers, header_numbers
from loadbay.storage import materialise
from tests.support.compare import assert_rows, get_query_plan

# Spark's size thresholds, scaled down so that small tables behave like large ones.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 64,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


def get_max_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_typed_claims_avoids_shuffle_and_splits_each_line_once(spark, usual_dir):
    claims_df = feeds.CLAIMS.extract(spark, usual_dir).table()
    plan = get_query_plan(
        run_sql(spark, feeds.read_sql_file("typed_claims"), {"typed_claims": claims_df})
    )
    assert "hashpartitioning" not in plan and "Python" not in plan
    assert plan.count("split(trim(") == 1


def test_headers_are_found_before_the_shuffle(spark, usual_dir):
    lines_df = feeds.REGISTRY.deliveries(spark, usual_dir)
    assert ", 4, Partial" in get_query_plan(header_numbers(lines_df, banner=3))
    assert "Sort" not in get_query_plan(header_numbers(lines_df, banner=0))


def test_long_preamble_is_ranked_per_partition(spark):
    lines_df = spark.range(20_000).selectExpr(
        "1 AS file_id", "id AS line_no", "string(id) line_text"
    )
    headers_df = file_headers(lines_df, DelimitedSource(skip_lines=1500))
    assert_rows(headers_df.select("header_text"), [("1500",)])
    assert "SPARK_PARTITION_ID" in get_query_plan(header_numbers(lines_df, banner=1500))


def test_lookup_over_broadcast_limit_distributes_skewed_key(spark, configure):
    configure(LARGE_SCALE_CONF | {MAX_BROADCAST_BYTES_KEY: 2000})
    df = spark.range(0, 30_000, 1, 16).selectExpr("if(id % 3 = 0, 0, id) AS key", "id")
    joined_df = join_lookup(
        df, spark.range(20_000).selectExpr("id AS key", "-id AS value"), "key"
    )
    keys = ((n if n % 3 else 0, n) for n in range(30_000))
    assert_rows(joined_df, [(key, n, -key) for key, n in keys if key < 20_000])
    assert get_max_partition_fraction(joined_df) < 0.15


def test_key_range_filter_is_pushed_down_to_scan(spark):
    df = materialise(spark.range(100).selectExpr("id DIV 10 AS key", "id"), "rows")
    filtered_df = filter_by_keys(
        df, spark.createDataFrame([(3,), (5,)], "key long"), "key"
    )
    assert_rows(filtered_df, [(n // 10, n) for n in (*range(30, 40), *range(50, 60))])
    assert "GreaterThanOrEqual(key,3), LessThanOrEqual(key,5)" in get_query_plan(
        filtered_df, "formatted"
    )


def test_row_numbering_distributes_large_group_across_partitions(spark, configure):
    configure(LARGE_SCALE_CONF)
    df = spark.range(30_000).selectExpr("least(id % 10, 3) AS g", "id * id AS at")
    groups = {
        g: [n * n for n in range(30_000) if min(n % 10, 3) == g] for g in range(4)
    }
    numbered_df = with_row_number(df, "g", ["at"], "n")
    assert_rows(
        numbered_df,
        [(g, sort_key, n) for g in groups for n, sort_key in enumerate(groups[g], 1)],
    )
    assert get_max_partition_fraction(numbered_df) < 0.3


@pytest.mark.parametrize(
    ("report", "row_count"),
    [
        ("claims_with_providers", 90_000),
        ("claim_coverage", 90_000),
        ("priced_claims", 90_000),
        ("running_billed", 90_000),
        ("provider_summary", 2001),
    ],
)
def test_reports_use_skew_join_for_hot_key(spark, configure, report, row_count):
    keys_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 3000) AS key"
    )
    key_exprs = [
        "string(key) AS provider_num",
        "string(key) AS member_id",
        "'A1' AS proc_code",
    ]
    date_sql = "DATE '2024-01-01'"
    amount_sql = "cast(1 AS decimal(12, 2))"
    columns_by_table = {
        "typed_claims": f"md5(string(id)) claim_num; {date_sql} service_date; 1 units; {amount_sql} billed",
        "current_providers": "'n' legal_name; 's' state_code",
        "coverage_spans": f"{date_sql} span_start; {date_sql} span_end",
        "fee_rates": f"{date_sql} effective_on; {amount_sql} rate",
        "providers": "key provider_id",
        "payments": f"key provider_id; {amount_sql} amount",
    }
    tables = {}
    for name, columns in columns_by_table.items():
        df = keys_df if name == "typed_claims" else keys_df.select("key").distinct()
        tables[name] = materialise(df.selectExpr(*key_exprs, *columns.split(";")), name)
    configure(LARGE_SCALE_CONF)
    tables["covered_days"] = run_sql(spark, feeds.read_sql_file("covered_days"), tables)
    result_df = run_sql(spark, feeds.read_sql_file(report), tables)
    assert result_df.toArrow().num_rows == row_count
    assert "skew=true" in get_query_plan(result_df)


def test_column_naming_distributes_wide_source_across_partitions(spark, configure):
    configure(LARGE_SCALE_CONF)
    raw_names_df = spark.range(20_000).selectExpr(
        "1L AS source_id", "int(id) AS column_no", "'Field' || (id DIV 2) AS raw_name"
    )
    column_names_df = name_source_columns(raw_names_df).select(
        "column_no", "column_name"
    )
    assert_rows(
        column_names_df, [(n, f"field{n // 2}" + "_2" * (n % 2)) for n in range(20_000)]
    )
    assert get_max_partition_fraction(column_names_df) < 0.15


def test_find_root_ancestors_handles_long_chain_and_large_cycle(spark):
    chain_df = spark.range(1000).selectExpr("id", "nullif(id - 1, -1) AS parent_id")
    cycle_df = spark.range(2000, 2500).selectExpr("id", "2000 + (id + 1) % 500")
    expected = [(n, 0, n, "rooted") for n in range(1000)]
    expected += [(n, None, None, "cycle") for n in range(2000, 2500)]
    assert_rows(find_root_ancestors(chain_df.union(cycle_df)), expected)


def test_hierarchy_uses_skew_joins_for_high_fanout_parent(spark, configure):
    nodes_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "xxhash64(id) AS id", "xxhash64(if(id % 3 = 0, 1L, id - 1)) AS parent_id"
    )
    configure(LARGE_SCALE_CONF)
    pointers_df = hierarchy._init_ancestor_pointers(materialise(nodes_df, "nodes"))
    materialised_df = materialise(pointers_df.repartition(8), "steps")
    for joined_df in (
        pointers_df,
        hierarchy._jump_pointers(
            materialised_df, materialised_df.filter("state IS NOT NULL")
        ),
    ):
        assert joined_df.toArrow().num_rows == 90_000 and "skew=true" in get_query_plan(
            joined_df
        )


def test_large_files_are_compared_in_chunks(spark, configure):
    configure(LARGE_SCALE_CONF)
    lines_df = spark.range(30_000).selectExpr(
        "id % 3 AS file_id",
        "if(id = 15002, 15006, id) AS line_no",
        "string(id DIV 3) AS line_text",
    )
    arrived_at = datetime(2024, 1, 1, tzinfo=UTC)
    listing_df = spark.createDataFrame([(1, arrived_at)], ["file_id", "arrived_at"])
    assert_rows(find_duplicate_files(lines_df, listing_df), [(0, 1, 10_000)])
