"""Archive crawled pages as WARC files, deduplicating large payloads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricemart.llm.frames import left_join_as_struct
from pricemart.llm.warc.source import read_warc, write_warc
from pricemart.workspace import materialize

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html;charset=utf-8\r\nContent-Length: %d\r\n\r\n"
UNKNOWN_URI = "about:blank"
URI_ESCAPES = {" ": "%20", "\t": "%09", "\r": "%0D", "\n": "%0A"}


def archive_pages(pages: DataFrame, path: str, min_revisit_bytes: int = 1000) -> None:
    """Write one WARC record per page (``page_id``, ``url``, ``html``) to a directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id becomes a response and the rest become revisits of it. Smaller payloads are always responses.

    Null HTML becomes an empty payload, and a null URL becomes ``about:blank``. Null ids sort
    lowest. Rows that tie for the largest id, such as duplicate rows, are all responses. Other
    columns are ignored, and empty input produces an empty directory.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    df = pages.select("page_id", _target_uri().alias("uri"), payload.alias("payload"))
    df = df.withColumn("digest", F.sha1("payload")).withColumn(
        "record_id", _record_id()
    )
    originals = (
        df.filter(F.length("payload") >= min_revisit_bytes)
        .select("digest", F.struct("page_id", "record_id", "uri").alias("page"))
        .groupBy("digest")
        .agg(F.max("page").alias("page"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .select("digest", "page.*")
    )
    joined = left_join_as_struct(
        df, F.col("digest"), materialize(originals, "originals"), "original"
    )
    is_revisit = F.isnotnull("original") & ~F.col("original.page_id").eqNullSafe(
        F.col("page_id")
    )
    original = F.when(is_revisit, F.col("original"))
    now = F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())
    headers = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        "WARC-Target-URI": F.col("uri"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["uri"],
        "Page-ID": F.col("page_id").cast("string"),
        "Refers-To-Page-ID": original["page_id"].cast("string"),
        "Content-Type": F.lit("application/http; msgtype=response"),
    }
    http_head = F.format_string(HTTP_HEAD, F.length("payload")).cast("binary")
    records = joined.select(
        F.map_from_arrays(F.lit(list(headers)), F.array(*headers.values())).alias(
            "headers"
        ),
        F.when(is_revisit, http_head)
        .otherwise(F.concat(http_head, "payload"))
        .alias("block"),
    )
    write_warc(records, path)


def read_archive_inventory(spark: SparkSession, path: str) -> DataFrame:
    """Return one metadata row per page in a directory written by :func:`archive_pages`.

    A response's size and digest are computed from its stored payload. A revisit's come from its
    headers and describe the full payload of the page that it ``refers_to``.
    """
    base_schema = "page_id long, record_type string, refers_to_page_id long"
    responses = read_warc(
        spark, path, f"{base_schema}, payload binary", "record_type = 'response'"
    )
    revisits = read_warc(
        spark,
        path,
        f"{base_schema}, payload_digest string, http_headers map<string, string>",
        "record_type = 'revisit'",
    )

    def select_metadata(records: DataFrame, size: Column, digest: Column) -> DataFrame:
        return records.select(
            "page_id",
            size.cast("long").alias("payload_bytes"),
            digest.alias("payload_digest"),
            "record_type",
            F.col("refers_to_page_id").alias("refers_to"),
        )

    header_cols = F.col("http_headers")["content-length"], F.substring_index(
        "payload_digest", ":", -1
    )
    computed_cols = F.length("payload"), F.sha1("payload")
    return select_metadata(responses, *computed_cols).union(
        select_metadata(revisits, *header_cols)
    )


def _target_uri() -> Column:
    uri = F.coalesce("url", F.lit(UNKNOWN_URI))
    for character, escape in URI_ESCAPES.items():
        uri = F.replace(uri, F.lit(character), F.lit(escape))
    return uri


def _record_id() -> Column:
    """Build a deterministic, UUID-formatted record id that is stable across task retries."""
    record_hash = F.md5(F.concat_ws(" ", "page_id", "uri", "digest"))
    return F.regexp_replace(
        record_hash, "(.{8})(.{4})(.{4})(.{4})(.{12})", "<urn:uuid:$1-$2-$3-$4-$5>"
    )
