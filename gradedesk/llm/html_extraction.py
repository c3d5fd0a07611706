"""Main-text extraction by wrapper induction.

Each page is aligned with its host's most common DOM shape. Slots with the same text on most pages are treated as
template, and variable slots in the content region as content. Each distinct shape is aligned once, and all
statistics are Spark aggregations over hashes from every page, so this scales to hosts of any size.
"""

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat_ws,
    inline,
    length,
    lit,
    map_from_entries,
    md5,
    posexplode,
    sort_array,
    struct,
    transform,
    udf,
    unhex,
    when,
    xxhash64,
)

from gradedesk.llm.batches import Batches, map_batches, to_list
from gradedesk.llm.dom import outline
from gradedesk.llm.shapes import find_content_region, assign_leaf_slots
from gradedesk.llm.url_filter import url_host
from gradedesk.operators.joins import MaterializedAggregate
from gradedesk.workspace import materialize_parquet


def _extract_outlines(pages: DataFrame) -> DataFrame:
    """Extract each page's `host`, `shape` and leaf `texts`, plus a `layout` key hashed from host and shape."""

    def parse(batches: Batches) -> Batches:
        for batch in batches:
            sources = (page.decode(errors="replace") for page in to_list(batch["html"]))
            shapes, texts = zip(*map(outline, sources), strict=True)
            parsed = batch.drop_columns("html").append_column(
                "shape", pa.array(shapes, pa.string())
            )
            yield parsed.append_column("texts", pa.array(texts, pa.list_(pa.string())))

    html = coalesce(col("html").cast("binary"), lit(b"")).alias("html")
    raw = pages.select(col("page_id").cast("long"), col("url").cast("string"), html)
    parsed = map_batches(
        raw, parse, "page_id long, url string, shape string, texts array<string>"
    )
    with_host = parsed.withColumn("host", url_host(col("url")))
    return with_host.withColumn("layout", unhex(md5(concat_ws("/", "host", "shape"))))


def _align_layouts(digests: DataFrame) -> DataFrame:
    """Align each layout with its host's most common shape, adding leaf `slots` and the `host_pages` count."""

    @udf("array<long>", useArrow=True)
    def compute_slot_ids(shape: str, reference_shape: str) -> list[int]:
        return [
            xxhash.xxh64_intdigest(slot.encode()) >> 1
            for slot in assign_leaf_slots(shape, reference_shape)
        ]

    layouts = materialize_parquet(digests.groupBy("layout", "host", "shape").count())
    most_common_shape = F.max(struct("count", "shape"))["shape"]
    host_stats = MaterializedAggregate(
        layouts.groupBy("host").agg(
            most_common_shape.alias("pivot"), F.sum("count").alias("host_pages")
        ),
        ["host"],
    )
    with_host_stats = host_stats.attach_to(layouts, spread_by=["layout"])
    return with_host_stats.select(
        "layout",
        "host",
        "shape",
        "host_pages",
        compute_slot_ids("shape", "pivot").alias("slots"),
    )


def _infer_templates(
    digests: DataFrame, layouts: DataFrame, min_share: float
) -> DataFrame:
    """Build a `template` map from constant slot ID to text hash for each host that has constant slots."""
    slots = MaterializedAggregate(
        layouts.select("layout", "host_pages", "slots"), ["layout"]
    )
    aligned = slots.attach_to(
        digests.filter("host != ''").select("layout", "host", "marks"),
        spread_by=["marks"],
    )
    slot_hashes = aligned.select(
        "host", "host_pages", inline(arrays_zip("slots", "marks"))
    )
    hash_counts = slot_hashes.groupBy(slot_hashes.columns).count()
    constant_slots = hash_counts.filter(
        (col("count") >= 2) & (col("count") >= min_share * col("host_pages"))
    )
    template = map_from_entries(collect_list(struct("slots", "marks")))
    return constant_slots.groupBy("host").agg(template.alias("template"))


def induce_wrappers(pages: DataFrame, *, min_share: float = 0.6) -> DataFrame:
    """Infer a `wrapper` for each `layout`: its content leaves, each with the hash of its template text, if any.

    A slot is constant if the same text appears on at least two pages and at least `min_share` of the host's
    distinct pages. Pages are deduplicated so that copies can't turn their own text into template. The body of an
    element marked as an article is never treated as template. Pages without a host have no template.
    """
    if not 0.5 < min_share <= 1:
        raise ValueError("min_share must be over 0.5 and at most 1")

    @udf("array<struct<leaf: int, template: long>>", useArrow=True)
    def build_wrapper(
        shape: str, sizes: list[int], is_constant: list[bool], hashes: list[int]
    ) -> list[tuple[int, int]]:
        region = find_content_region(shape, sizes, is_constant)
        return [
            (leaf, hashes[leaf] if is_template else None)
            for leaf, is_template in region.items()
        ]

    text_hashes = transform("texts", lambda text: xxhash64(text)).alias("marks")
    sizes = transform("texts", lambda text: length(text)).alias("sizes")
    digests = materialize_parquet(
        _extract_outlines(pages)
        .select("layout", "host", "shape", text_hashes, sizes)
        .distinct()
    )
    layouts = materialize_parquet(_align_layouts(digests))
    templates = MaterializedAggregate(
        _infer_templates(digests, layouts, min_share), ["host"]
    )

    leaves = digests.select("layout", posexplode("sizes").alias("leaf", "size"))
    leaf_totals = leaves.groupBy("layout", "leaf").agg(F.sum("size").alias("size"))
    layout_sizes = leaf_totals.groupBy("layout").agg(
        sort_array(collect_list(struct("leaf", "size")))["size"].alias("sizes")
    )
    is_constant = transform("slots", lambda slot: col("template")[slot].isNotNull())
    template_hashes = transform(
        "slots", lambda slot: coalesce(col("template")[slot], lit(0))
    )
    enriched_layouts = templates.attach_to(
        layouts, spread_by=["layout"], how="left"
    ).join(layout_sizes, "layout")
    return enriched_layouts.select(
        "layout",
        build_wrapper("shape", "sizes", is_constant, template_hashes).alias("wrapper"),
    )


def extract_main_text(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Extract the main text from each row's full `html`, returning `page_id`, `url` and `text`.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined by newlines.
    Null HTML yields an empty string, and malformed markup is parsed on a best-effort basis. If a page's layout
    has no wrapper, all text not marked as boilerplate is kept. Duplicate rows and null IDs or URLs get no
    special handling; other columns are ignored.
    """

    def get_content_text(entry: Column) -> Column:
        text = col("texts")[entry["leaf"]]
        return when(~xxhash64(text).eqNullSafe(entry["template"]), text)

    parsed = _extract_outlines(pages).drop("host", "shape")
    with_wrapper = MaterializedAggregate(wrappers, ["layout"]).attach_to(
        parsed, spread_by=["page_id", "url"], how="left"
    )
    blocks = coalesce(transform("wrapper", get_content_text), "texts")
    return with_wrapper.select("page_id", "url", array_join(blocks, "\n").alias("text"))
