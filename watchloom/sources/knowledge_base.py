"""The searchable store of wiki sections."""

import re
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from watchloom.functions.columns import all_not_null, union_all
from watchloom.functions.hashing import fingerprint
from watchloom.models.encoders import TextEncoder, with_embedding
from watchloom.operators import knowledge
from watchloom.session import materialize
from watchloom.sources.store import OutputFolder, glob_paths

# Compaction interval, in generations. A compacted generation is a full snapshot, so readers can skip earlier ones.
COMPACT_EVERY = 16

_SECTION_SCHEMA = """
    page_id BIGINT, chunk_no INT, section_title STRING, text STRING, page_title STRING, url STRING, author STRING,
    labels ARRAY<STRING>, embedding ARRAY<FLOAT>"""


class SectionStore:
    """Stores sections and their embeddings incrementally, in numbered generations that hold only changed pages.

    In addition to its sections, each page has one row with its content hash. A null hash is a tombstone for a deleted
    page. Reads use only the latest generation of each page and ignore partially written generations.
    """

    def __init__(
        self,
        out: OutputFolder,
        encoder: TextEncoder | None,
        compact_every: int = COMPACT_EVERY,
    ) -> None:
        self.out = out
        self.encoder = encoder
        self.compact_every = compact_every

    def sections(self) -> DataFrame:
        return self._current().filter(all_not_null("chunk_no")).drop("content")

    def apply_new_crawls(self, wiki_pages_df: DataFrame) -> None:
        """Apply crawls in date order, starting from the last applied crawl to pick up its late-arriving pages."""
        crawl_paths = glob_paths(
            self.out.spark, self.out.path("knowledge/raw/crawl_date=*")
        )
        last_crawl_date = max(
            (path.rsplit("=", 1)[1] for path in crawl_paths), default=""
        )
        for (crawl_date,) in sorted(
            wiki_pages_df.select("crawl_date").distinct().collect()
        ):
            if crawl_date.isoformat() >= last_crawl_date:
                self.apply_crawl(
                    crawl_date,
                    wiki_pages_df.filter(F.col("crawl_date") == crawl_date).drop(
                        "crawl_date"
                    ),
                )

    def apply_crawl(self, crawl_date: date, pages_df: DataFrame) -> None:
        """Sync the store with a full crawl, upserting new or changed pages and deleting missing ones."""
        raw_df = self.out.table(f"knowledge/raw/crawl_date={crawl_date}").replace(
            pages_df.distinct()
        )
        content_cols = "markup", "body", "page_title", "url", "author", "labels"
        crawled_df = raw_df.withColumnRenamed("title", "page_title").select(
            "page_id", *content_cols
        )
        crawled_df = crawled_df.withColumn("content", fingerprint(*content_cols))
        current_df = self._current()
        stored_hashes_df = current_df.filter(all_not_null("content")).selectExpr(
            "page_id", "content AS stored"
        )
        joined_df = crawled_df.join(stored_hashes_df, "page_id", "full")
        changed_df = materialize(
            joined_df.filter("content IS DISTINCT FROM stored").drop("stored")
        )
        if changed_df.isEmpty():
            return

        generation = self._newest_generation() + 1
        sections_df = materialize(knowledge.sections(changed_df.drop("content")))
        self.out.table(
            f"knowledge/records/crawl_date={crawl_date}/generation={generation}",
            format="json",
        ).replace(sections_df)
        output_dfs = [
            with_embedding(sections_df, "text", "embedding", self.encoder),
            changed_df.select("page_id", "content"),
        ]
        if generation % self.compact_every == 0:
            unchanged_df = current_df.join(changed_df, "page_id", "left_anti")
            output_dfs.append(
                unchanged_df.filter(all_not_null("chunk_no") | all_not_null("content"))
            )
        self.out.table(f"knowledge/sections/generation={generation}").replace(
            union_all(output_dfs)
        )

    def _newest_generation(self) -> int:
        markers = glob_paths(
            self.out.spark, self.out.path("knowledge/sections/generation=*/_SUCCESS")
        )
        return max(
            (int(re.search(r"=(\d+)/_SUCCESS$", marker)[1]) for marker in markers),
            default=-1,
        )

    def _current(self) -> DataFrame:
        """Return the rows of each page's latest generation."""
        latest = self._newest_generation()
        schema = StructType.fromDDL(
            f"{_SECTION_SCHEMA}, content STRING, generation INT"
        )
        since_compaction = F.col("generation").between(
            latest - latest % self.compact_every, latest
        )
        sections_df = (
            self.out.table("knowledge/sections").read(schema).filter(since_compaction)
        )
        latest_generations_df = sections_df.groupBy("page_id").agg(
            F.max("generation").alias("generation")
        )
        return sections_df.join(
            latest_generations_df, ["page_id", "generation"], "left_semi"
        ).drop("generation")
