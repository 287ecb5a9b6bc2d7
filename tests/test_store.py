import re

import pytest
from pyspark.sql.functions import lit, raise_error

from evenkeel.sources import store as store_module
from evenkeel.sources.store import Store, append, delete, overwrite, upsert
from evenkeel.sources.tables import Table

NOTES = Table("notes", {"id": "bigint", "text": "string"}, ("id",))
OTHER = Table("other", NOTES.columns, NOTES.key)


@pytest.fixture
def notes(spark):
    return lambda *rows: spark.createDataFrame(list(rows), NOTES.schema)


def read_sorted_rows(spark, location, table=NOTES):
    return sorted(map(tuple, Store(spark, location).read(table).collect()))


def test_changes_apply_in_order(spark, location, notes):
    store = Store(spark, location)
    assert read_sorted_rows(spark, location) == []
    store.commit(append(NOTES, notes((1, "a"), (1, "b"), (2, "c"), (3, "d"))))
    store.commit(upsert(NOTES, notes((1, None), (4, "e"))))
    store.commit(delete(NOTES, notes((2, None), (4, None), (9, None))))
    store.commit(append(NOTES, notes((2, "back"))))
    assert read_sorted_rows(spark, location) == [(1, None), (2, "back"), (3, "d")]
    assert store.read(NOTES, within=notes((2, ""), (4, "")).select("id")).collect() == [
        (2, "back")
    ]

    store.compact()
    assert read_sorted_rows(spark, location) == [(1, None), (2, "back"), (3, "d")]
    assert len({path.rsplit("/", 2)[0] for path in store.read(NOTES).inputFiles()}) == 1
    store.commit(overwrite(NOTES, notes((7, "only"))))
    assert read_sorted_rows(spark, location) == [(7, "only")]


def test_commit_is_atomic_when_write_fails(spark, location, notes):
    store = Store(spark, location)
    store.commit(append(NOTES, notes((1, "a"))))
    failing_df = notes((2, "b")).withColumn("text", raise_error("no").cast("string"))
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        store.commit(
            upsert(NOTES, notes((1, "changed"))), append(OTHER, failing_df), step="both"
        )
    assert read_sorted_rows(spark, location) == [(1, "a")]
    assert not Store(spark, location).has(OTHER) and not Store(
        spark, location
    ).finished("both")


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(
    spark, location, notes
):
    store = Store(spark, location)
    store.commit(append(NOTES, notes((1, "a"))))
    store.commit(append(NOTES, notes((2, "b")).withColumn("weight", lit(0.5))))
    assert read_sorted_rows(spark, location) == [(1, "a", None), (2, "b", 0.5)]
    with pytest.raises(ValueError, match="notes.weight is double"):
        store.commit(append(NOTES, notes((3, "c")).withColumn("weight", lit("heavy"))))


def test_linked_data_is_read_in_place_and_not_modified(
    spark, location, notes, tmp_path
):
    source_path = str(tmp_path / "source")
    notes((1, "a"), (2, "b")).write.parquet(source_path)
    store = Store(spark, location)
    store.link({NOTES: source_path})
    store.commit(upsert(NOTES, notes((1, "changed"))))
    store.link({NOTES: source_path})
    store.create(NOTES)
    assert read_sorted_rows(spark, location) == [(1, "changed"), (2, "b")]
    assert sorted(spark.read.parquet(source_path).collect()) == [(1, "a"), (2, "b")]


def test_commit_from_stale_writer_is_rejected(spark, location, notes):
    writer = Store(spark, location)
    stale_writer = Store(spark, location)
    writer.commit(append(NOTES, notes((1, "first"))))
    with pytest.raises(RuntimeError, match="Another job"):
        stale_writer.commit(append(NOTES, notes((1, "second"))))
    assert read_sorted_rows(spark, location) == [(1, "first")]


def test_reads_prune_buckets_without_shuffles_or_joins(spark, location, notes, capsys):
    store = Store(spark, location)
    store.commit(append(NOTES, notes(*[(n, "old") for n in range(30)])))
    store.commit(upsert(NOTES, notes((7, "new"))))
    store.read(NOTES).explain()
    assert not re.search("Exchange|Join", capsys.readouterr().out)

    pruned_df = store.read(NOTES, within=notes((7, "")).select("id"))
    assert len(pruned_df.inputFiles()) == 1 < len(store.read(NOTES).inputFiles())
    for df in (pruned_df, store.rows_of(NOTES, 7)):
        df.explain()
        plan = capsys.readouterr().out
        assert re.search(r"PartitionFilters: \[[^]]*_bucket#\d+ = \d", plan)
        assert re.search(r"PushedFilters: \[[^]]*\(id,7\)", plan)
        assert df.collect() == [(7, "new")]


def test_upsert_rewrites_only_files_with_matching_keys(spark, location, notes):
    store = Store(spark, location)

    def commit_and_list_files(change) -> set[str]:
        store.commit(change)
        return set(store.read(NOTES).inputFiles())

    loaded = commit_and_list_files(
        append(NOTES, notes(*[(n, "old") for n in range(30)]))
    )
    inserted = commit_and_list_files(upsert(NOTES, notes((30, "new"))))
    updated = commit_and_list_files(upsert(NOTES, notes((7, "new"))))
    assert loaded < inserted and len(inserted - updated) == len(updated - inserted) == 1
    assert store.last_written(NOTES).collect() == [(7, "new")]
    assert read_sorted_rows(spark, location) == [
        (n, "new" if n in (7, 30) else "old") for n in range(31)
    ]


def test_small_files_are_compacted_without_rewriting_oldest(
    spark, location, notes, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_PIECES", 3)
    store = Store(spark, location)
    store.commit(append(NOTES, notes((1, "a"))))
    (oldest,) = store.read(NOTES).inputFiles()
    for text in "bcdef":
        store.commit(append(NOTES, notes((1, text))))
        assert (
            oldest in store.read(NOTES).inputFiles()
            and len(store.read(NOTES).inputFiles()) <= 3
        )
    assert read_sorted_rows(spark, location) == [(1, text) for text in "abcdef"]


def test_key_high_water_mark_is_cached_and_never_decreases(
    spark, location, notes, buckets_read
):
    store = Store(spark, location)
    store.commit(append(NOTES, notes((5, "a"))))
    assert store.highest(NOTES) == 5
    store.commit(append(NOTES, notes((9, "b"))))
    store.commit(delete(NOTES, notes((9, None))))
    with buckets_read() as scanned_buckets:
        assert Store(spark, location).highest(NOTES) == 9 and not scanned_buckets
