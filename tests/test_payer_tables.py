"""Test the warehouse side effects of payer jobs."""

from loadbay.payer import audits, feeds, reloads
from loadbay.sources.files import list_files
from loadbay.sources.reader import read_files
from tests.support.compare import assert_rows


def test_valid_and_quarantined_counts_sum_to_total_claims(spark, usual_dir):
    quarantined_count = audits.quarantine_ragged_claims(spark, usual_dir).count()
    valid_count = spark.table("payer.sound_claims").count()
    assert 0 < quarantined_count < valid_count
    assert (
        quarantined_count + valid_count
        == feeds.CLAIMS.extract(spark, usual_dir).rows.count()
    )


def test_merge_reads_only_new_files_and_is_idempotent(
    spark, warehouse, tmp_path, monkeypatch
):
    def merge():
        df = reloads.merge_claim_files(
            warehouse, list_files(spark, [str(landing_dir)]), listing_df
        )
        return df.select("claim_num", "billed", "file_id", "version_count")

    def spy_read_files(files, source):
        extract = read_files(files, source)
        opened_files.append(
            [uri[-5:] for uri in extract.rows.inputFiles() if uri.endswith(".txt")]
        )
        return extract

    opened_files, landing_dir, header = (
        [],
        tmp_path / "landing",
        "Claim #,Service-Date,Billed (USD)\n",
    )
    monkeypatch.setattr(reloads, "read_files", spy_read_files)
    listing_df = spark.sql("SELECT 1L AS file_id, TIMESTAMP '2024-08-01' AS arrived_at")
    landing_dir.mkdir()
    (landing_dir / "2.txt").write_text(header + "A,2024-01-01,1\nB,2024-01-01,2\n")
    merge()
    (landing_dir / "1.txt").write_text(header + "A,2024-01-01,4\n")
    for _ in range(2):
        assert_rows(merge(), [("A", 4, 1, 2), ("B", 2, 2, 1)])
    assert opened_files == [["2.txt"], ["1.txt"]]


def test_reload_leaves_no_stale_files(spark, usual_dir, tmp_path):
    df = reloads.reload_registry(spark, usual_dir, str(tmp_path))
    assert {path.as_uri() for path in tmp_path.rglob("*.parquet")} == set(
        df.inputFiles()
    )
