"""Derive linked metadata (WAT) and plain-text (WET) records from the responses in a web crawl."""

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from candlelake.llm import warc
from candlelake.llm.warc import Headers
from candlelake.llm.web_pages import Page, Response, decode_text
from candlelake.session import materialized, ship_package

_HTML_TYPES = ("text/html", "application/xhtml+xml")


def derive_records(
    records: DataFrame, max_inflated_bytes: int = 128 << 20
) -> DataFrame:
    """Derive ``(headers, block, problem)`` records from each ``response`` in ``records``, without a shuffle.

    Each response produces a ``metadata`` record. Its JSON holds the source's WARC and HTTP headers in order, the
    digest check results, and the page's title, meta elements and links. HTML and other text responses of any length
    also produce a ``conversion`` record. Both reference the source in ``WARC-Refers-To`` and each other in
    ``WARC-Concurrent-To``, and copy the source's URI, date and digests.

    Conversion is skipped if the content cannot be decompressed or inflates beyond ``max_inflated_bytes``. ``problem``
    reports these cases and digest mismatches. Headers missing from the source are omitted, but a missing id is derived
    from the record. Null blocks are treated as empty, and rows with null headers are skipped. Ids depend only on the
    source, so duplicate rows produce duplicate records. Extra columns are ignored, and empty input returns no rows.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sources = warc.iter_records(batches)
        yield from warc.to_record_batches(
            record
            for source in sources
            for record in _derive_from_response(*source, max_inflated_bytes)
        )

    ship_package(records.sparkSession)
    return records.select("headers", "block").mapInArrow(convert, warc.RECORD_SCHEMA)


def flatten_derived_records(derived: DataFrame) -> DataFrame:
    """Extract the references and digests of derived records into columns, followed by their full headers and text."""
    fields = {
        "record_type": "WARC-Type",
        "record_id": "WARC-Record-ID",
        "refers_to": "WARC-Refers-To",
        "concurrent_to": "WARC-Concurrent-To",
        "target_uri": "WARC-Target-URI",
        "captured_at": "WARC-Date",
        "block_digest": "WARC-Block-Digest",
        "source_block_digest": "Source-Block-Digest",
        "source_payload_digest": "Source-Payload-Digest",
    }
    columns = (f"fields['{name}'] AS {column}" for column, name in fields.items())
    with_header_map = derived.selectExpr(
        "headers", "map_from_entries(headers) AS fields", "block", "problem"
    )
    return with_header_map.selectExpr(
        *columns, "headers", "CAST(block AS STRING) AS content", "problem"
    )


def build_derivatives(
    spark: SparkSession, crawl_dir: str, output_dir: str
) -> dict[str, int]:
    """Convert a folder of archives to ``wat`` and ``wet`` folders under ``output_dir``, and return record counts."""
    with materialized(derive_records(warc.read_archives(spark, crawl_dir))) as derived:
        record_types = {"wat": "metadata", "wet": "conversion"}
        outputs = {
            name: derived.where(warc.get_header("WARC-Type") == record_type)
            for name, record_type in record_types.items()
        }
        return {
            name: warc.write_archives(df, f"{output_dir}/{name}", f"warc.{name}.gz")
            for name, df in outputs.items()
        }


def _derive_from_response(
    headers: Headers, block: bytes, max_inflated_bytes: int
) -> Iterator[tuple[Headers, bytes, str | None]]:
    source = warc.headers_to_dict(headers)
    if source.get("warc-type", "").lower() != "response":
        return
    response = Response.parse(block)
    content = response.content(max_inflated_bytes)
    content_type = (
        source if response.status is None else warc.headers_to_dict(response.headers)
    ).get("content-type", "")
    page = None if content is None else _extract_page(content, content_type)
    digest_checks = {
        "Block-Digest-Matches": warc.digest_matches(
            source.get("warc-block-digest"), block
        ),
        "Payload-Digest-Matches": warc.digest_matches(
            source.get("warc-payload-digest"), response.payload
        ),
    }
    problem = (
        "wrong digest"
        if False in digest_checks.values()
        else "unreadable content" if content is None else None
    )
    blocks = {
        "metadata": (
            "application/json",
            _build_metadata_json(headers, response, page, digest_checks),
        )
    }
    if page is not None:
        blocks["conversion"] = ("text/plain; charset=utf-8", page.text.encode())
    source_id = source.get("warc-record-id") or warc.record_id(
        json.dumps(headers), warc.digest(block)
    )
    ids = {
        record_type: warc.record_id(record_type, source_id) for record_type in blocks
    }
    lineage = {
        "WARC-Refers-To": source_id,
        "WARC-Target-URI": source.get("warc-target-uri"),
        "WARC-Date": source.get("warc-date"),
        "WARC-Truncated": source.get("warc-truncated"),
        "Source-Block-Digest": source.get("warc-block-digest") or warc.digest(block),
        "Source-Payload-Digest": source.get("warc-payload-digest")
        or warc.digest(response.payload),
    }
    for record_type, (media_type, body) in blocks.items():
        sibling_id = ids.get("conversion" if record_type == "metadata" else "metadata")
        record_fields = {
            "WARC-Concurrent-To": sibling_id,
            "WARC-Block-Digest": warc.digest(body),
            "Content-Type": media_type,
        }
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": ids[record_type],
            **lineage,
            **record_fields,
            "Content-Length": str(len(body)),
        }
        yield [field for field in fields.items() if field[1] is not None], body, problem


def _extract_page(content: bytes, content_type: str) -> Page | None:
    """Parse textual content into a page. Content without a type is treated as HTML if it starts with a tag."""
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type in _HTML_TYPES or (
        not media_type and content.lstrip().startswith(b"<")
    ):
        return Page.parse(decode_text(content, content_type))
    return (
        Page(decode_text(content, content_type))
        if media_type.startswith("text/")
        else None
    )


def _build_metadata_json(
    headers: Headers,
    response: Response,
    page: Page | None,
    digest_checks: dict[str, bool | None],
) -> bytes:
    http = {
        "Status": response.status,
        "Headers": response.headers,
        "Entity-Length": len(response.payload),
    }
    if page is not None:
        http["HTML-Metadata"] = {
            "Head": {"Title": page.title, "Metas": page.metas},
            "Links": page.links,
        }
    envelope = {
        "WARC-Header-Metadata": headers,
        "Payload-Metadata": {**digest_checks, "HTTP-Response-Metadata": http},
    }
    return json.dumps({"Envelope": envelope}).encode()
