"""Jobs that keep state, run more than once as a deployment runs them."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from deskline import storage
from deskline.operators.model import ModelLoadError
from deskline.plans import cleaning, knowledge, training, triage


@pytest.fixture
def landed(spark, sf001):
    """A tables folder of our own, whose tickets and replies are folders of several part files."""
    folder = tempfile.mkdtemp(prefix="landed-", dir="/tmp")
    for name in os.listdir(sf001):
        if name.startswith(("tickets", "agent_replies", "intake_events")):
            spark.read.parquet(os.path.join(sf001, name)).repartition(3).write.parquet(os.path.join(folder, name))
        elif name.startswith(("kb_", "ticket_workbooks")):
            shutil.copyfile(os.path.join(sf001, name), os.path.join(folder, name))
    return folder


def _same(a, b):
    return a.count() == b.count() and a.exceptAll(b).count() == 0


def test_index_follows_files_rewritten_in_place(spark, landed):
    assert knowledge.knowledge_index(spark, landed).select("file_id").distinct().count() > 3
    path = os.path.join(landed, "kb_files.parquet")
    few = spark.read.parquet(path).filter("path like '%.md' and length(content) > 100").orderBy("file_id").limit(3)
    pq.write_table(few.toArrow(), path)
    assert knowledge.knowledge_index(spark, landed).select("file_id").distinct().count() <= 3


def test_ticket_merge_keeps_numbers_absent_from_the_next_batch(spark, landed):
    first = cleaning.upsert_clean_tickets(spark, landed)
    numbers = {r.number for r in first.select("number").collect()}
    again = cleaning.upsert_clean_tickets(spark, landed)
    assert _same(again, cleaning.current_tickets(spark, landed))
    path = os.path.join(landed, "tickets.parquet")
    batch = spark.read.parquet(path).limit(5).toPandas()
    batch["number"] = "INC-new"  # made up for the test
    spark.createDataFrame(batch, spark.read.parquet(path).schema).write.mode("overwrite").parquet(path)
    merged = cleaning.upsert_clean_tickets(spark, landed)
    assert {r.number for r in merged.select("number").collect()} == numbers | {"INC-new"}


def test_refresh_overwrites_changed_files_only(spark, landed):
    def stored_files() -> dict[str, set]:
        """Files of the stored table and their times of change, by knowledge file."""
        target = storage.output_path(spark, "vectors-by-file", landed).replace("file:", "")
        return {d: {(f, os.stat(os.path.join(target, d, f)).st_mtime_ns) for f in os.listdir(os.path.join(target, d))}
                for d in os.listdir(target) if d.startswith("file=")}

    first = knowledge.refresh_knowledge_index_job(spark, landed)
    chunks, before = first.groupBy("file_id").count().collect(), stored_files()
    assert knowledge.refresh_knowledge_index_job(spark, landed).count() == sum(r["count"] for r in chunks)
    assert stored_files() == before

    changed, emptied, removed, *kept = sorted(r.file_id for r in chunks)
    path = os.path.join(landed, "kb_files.parquet")
    files = spark.read.parquet(path)
    # One file gets new text, one loses its text and one goes; made up for the test.
    files = files.where(F.col("file_id") != removed).withColumns({
        "content": F.when(F.col("file_id") == changed, "new text").when(F.col("file_id") == emptied, "").otherwise(F.col("content")),
        "modified_at": F.when(F.col("file_id").isin(changed, emptied), F.current_timestamp()).otherwise(F.col("modified_at"))})
    pq.write_table(files.toArrow(), path)
    spark.catalog.refreshByPath(path)
    rows = knowledge.refresh_knowledge_index_job(spark, landed).collect()
    assert {r.file_id for r in rows} == {changed, *kept}
    assert [r.chunk_text for r in rows if r.file_id == changed] == ["new text"]
    after = stored_files()
    assert {d for d in before if after[d] != before[d]} == {f"file={i}" for i in (changed, emptied, removed)}
    assert knowledge.refresh_knowledge_index_job(spark, landed).count() == len(rows)
    assert stored_files() == after


def test_cache_keeps_its_first_answer(spark, landed):
    before = triage.cache_responses(spark, landed).select("prompt_hash", "reply_id").toPandas()
    path = os.path.join(landed, "agent_replies.parquet")
    replies = spark.read.parquet(path)
    earlier = (replies.filter("error is null and response is not null")
               .withColumn("reply_id", F.col("reply_id") + 10 ** 9)
               .withColumn("generated_at", F.col("generated_at") - F.expr("interval 9 days")))
    earlier.write.mode("append").parquet(path)
    after = triage.cache_responses(spark, landed).select("prompt_hash", "reply_id").toPandas()
    assert sorted(map(tuple, before.values)) == sorted(map(tuple, after.values))


def test_loading_a_model_that_was_never_saved_names_its_path(spark, landed):
    with pytest.raises(ModelLoadError, match=training.model_path(spark, landed)):
        training.load_model_job(spark, landed)


def test_workbook_tickets_reach_the_clean_table(spark, landed):
    both = cleaning.consolidate_ticket_sources(spark, landed)
    landed_rows = cleaning.read_workbooks(spark, landed)
    numbers = {r.number for r in landed_rows.filter("number is not null").select("number").collect()}
    numbers |= {r.number for r in cleaning.current_tickets(spark, landed).select("number").collect()}
    assert sorted(r.number for r in both.select("number").collect()) == sorted(numbers)
    rows = both.count()
    assert cleaning.consolidate_ticket_sources(spark, landed).count() == rows


def test_changed_and_withdrawn_workbooks_give_the_rows_of_a_fresh_run(spark, landed, tmp_path):
    cleaning.consolidate_ticket_sources(spark, landed)
    path = os.path.join(landed, "ticket_workbooks.parquet")
    schema, (one, other, *_) = pq.read_schema(path), pq.read_table(path).to_pylist()
    # Two workbooks exchange their content, then one of them goes; made up for the test.
    exchanged = [one | {"content": other["content"]}, other | {"content": one["content"]}]
    for books in (exchanged, exchanged[:1]):
        pq.write_table(pa.Table.from_pylist(books, schema), path)
        spark.catalog.refreshByPath(path)
        again = cleaning.consolidate_ticket_sources(spark, landed)
        fresh = shutil.copytree(landed, tmp_path / f"fresh-{len(books)}")
        assert _same(again, cleaning.consolidate_ticket_sources(spark, str(fresh)))
    assert again.where(F.col("source_file") == other["path"]).isEmpty()
    assert not again.where(F.col("source_file") == one["path"]).isEmpty()


def test_workbook_folder_follows_its_files(spark, sf01, tmp_path):
    books = spark.read.parquet(f"{sf01}/ticket_workbooks.parquet").orderBy("path").limit(2).collect()
    folder = tmp_path / "work books"
    for place, book in zip(["_north/a b.xlsx", "south.xlsx"], books):
        (folder / place).parent.mkdir(parents=True, exist_ok=True)
        (folder / place).write_bytes(book.content)
    # A damaged file, made up for the test.
    (folder / "~$south.xlsx").write_bytes(b"no workbook")

    def rows():
        table = cleaning.clean_workbook_folder(spark, str(folder))
        return sorted((r.source_file, r.sheet_row, r.number) for r in table.collect())

    def rejects():
        return spark.read.parquet(storage.output_path(spark, "workbook_rejects", str(folder))).where("error is not null").collect()

    first = rows()
    assert {r[0] for r in first} == {"_north/a b.xlsx", "south.xlsx"}
    assert [r.source_file for r in rejects()] == ["~$south.xlsx"]
    assert rows() == first
    # One file changes, one goes, one comes, and the damaged one is mended.
    (folder / "south.xlsx").write_bytes(books[0].content)
    (folder / "~$south.xlsx").write_bytes(books[1].content)
    (folder / "_north/a b.xlsx").rename(folder / "moved.xlsx")
    after = rows()
    copy = tmp_path / "copy"
    shutil.copytree(folder, copy)
    fresh = sorted((r.source_file, r.sheet_row, r.number) for r in cleaning.clean_workbook_folder(spark, str(copy)).collect())
    assert after == fresh and {r[0] for r in after} == {"moved.xlsx", "south.xlsx", "~$south.xlsx"}
    assert rejects() == []
