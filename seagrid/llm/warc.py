"""Derivatives of web captures: metadata and plain-text records linked to their responses.

For each response record a `metadata` record describes the capture (status,
content type, title, HTTP header fields and links) and, for HTML and plain text, a
`conversion` record holds its text. Both name the response in WARC-Refers-To and
keep its target, date and payload digest.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame

from seagrid.llm.bpe import text_slices

SCHEMA = (
    "record_type string, record_id string, refers_to string, target_uri string, date string, content_type string, "
    "source_headers map<string,string>, payload_digest string, block_digest string, content_length bigint, content string"
)
#: Elements whose content is no text; "" stands for comments.
CLOSING = {"": re.compile("-->")} | {
    name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "noscript", "template", "head")
}
OPENING = re.compile(r"<!--|<(script|style|noscript|template|head)\b", re.I)
#: Elements that end a line.
BREAK = re.compile(
    r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|figure|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre|section|table|tr|ul)\b[^>]*>",
    re.I,
)
TAG, BLANKS = re.compile(r"<[^>]*>"), re.compile(r"[^\S\n]+")
ANCHOR, LINK = re.compile(r"<a\b[^>]*>", re.I), re.compile(r"\bhref\s*=\s*[\"']?([^\"'\s>]+)", re.I)
TITLE, TITLE_END = re.compile(r"<title\b[^>]*>", re.I), re.compile("</title", re.I)
CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w-]+)", re.I)


def digest(block: bytes) -> str:
    """A record digest as WARC headers write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def headers(lines: list[bytes]) -> dict[str, str]:
    """Header fields by lower-case name; repeated ones are joined, a line without colon is passed over."""
    found: dict[str, str] = {}
    for line in lines:
        name, colon, value = line.decode("utf-8", "replace").partition(":")
        if colon:
            name, value = name.strip().lower(), value.strip()
            found[name] = f"{found[name]}, {value}" if name in found else value
    return found


def without_hidden(page: str) -> str:
    """A page without comments, scripts and other elements that show no text; unclosed ones stay.

    Once an element isn't closed up to the end of the page, its kind isn't looked
    for again, so the time grows with the length of the page.
    """
    kept, done, unclosed = [], 0, set()
    opening = OPENING.search(page)
    while opening:
        name, at = (opening[1] or "").casefold(), opening.end()
        closing = None if name in unclosed else CLOSING[name].search(page, at)
        if closing:
            kept += [page[done : opening.start()], " "]
            done = at = closing.end()
        else:
            unclosed.add(name)
        opening = OPENING.search(page, at)
    return "".join(kept) + page[done:]


def page_text(page: str) -> str:
    """Visible text of an HTML page, one line per block element."""
    page = without_hidden(page)
    # Behind the last ">" no tag ends, and looking for one there would take long.
    end = page.rfind(">") + 1
    text = html.unescape(TAG.sub(" ", BREAK.sub("\n", page[:end])) + page[end:])
    lines = (BLANKS.sub(" ", line).strip() for line in text.split("\n"))
    return "\n".join(line for line in lines if line)


def page_title(page: str) -> str | None:
    """The title of an HTML page; none without a closing tag."""
    opening = TITLE.search(page, 0, page.rfind(">") + 1)
    closing = opening and TITLE_END.search(page, opening.end())
    return " ".join(html.unescape(page[opening.end() : closing.start()]).split()) if closing else None


def page_links(page: str) -> list[str]:
    """Targets of the links of an HTML page, each once."""
    found = (LINK.search(anchor) for anchor in ANCHOR.findall(page + ">"))
    return list(dict.fromkeys(html.unescape(link[1]) for link in found if link))


def derive(record: bytes | None) -> list[dict]:
    """The derivatives of one WARC record; none for anything but a response with an id."""
    top, _, block = (record or b"").partition(b"\r\n\r\n")
    first, *fields = top.split(b"\r\n")
    warc = headers(fields)
    if not first.startswith(b"WARC/") or warc.get("warc-type", "").lower() != "response" or "warc-record-id" not in warc:
        return []
    if warc.get("content-length", "").isdigit():
        block = block[: int(warc["content-length"])]
    head, _, payload = block.partition(b"\r\n\r\n")
    status, *fields = head.split(b"\r\n")
    http = headers(fields)
    kind = http.get("content-type", "").split(";")[0].strip().lower()
    named = CHARSET.search(http.get("content-type", ""))
    try:
        body = payload.decode(named[1] if named else "utf-8", "replace")
    except LookupError:
        body = payload.decode("utf-8", "replace")
    is_page = kind in ("text/html", "application/xhtml+xml")
    facts = {
        "status": status.decode("latin-1"),
        "payloadType": kind,
        "payloadLength": str(len(payload)),
        "title": page_title(body) if is_page else None,
    }
    lines = [f"{k}: {v}" for k, v in facts.items() if v]
    lines += [f"sourceHeader: {k}: {' '.join(v.split())}" for k, v in http.items()]
    lines += [f"outlink: {link}" for link in page_links(body)] if is_page else []
    made = [("metadata", "application/warc-fields", "\r\n".join(lines) + "\r\n")]
    if is_page or kind == "text/plain":
        made.append(("conversion", "text/plain", page_text(body) if is_page else body))
    source = warc["warc-record-id"]
    return [
        {
            "record_type": name,
            # The same response gives the same ids again, so a repeated run makes no second records.
            "record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source} {name}')}>",
            "refers_to": source,
            "target_uri": warc.get("warc-target-uri"),
            "date": warc.get("warc-date"),
            "content_type": content_type,
            "source_headers": list(http.items()),
            "payload_digest": warc.get("warc-payload-digest") or digest(payload),
            "block_digest": digest(content.encode()),
            "content_length": len(content.encode()),
            "content": content,
        }
        for name, content_type, content in made
    ]


def build_derivatives(records: DataFrame, record: str = "record") -> DataFrame:
    """Metadata and conversion records of all responses in a column of whole WARC records (binary).

    Null, empty and broken records, requests and other kinds give none; a
    response without a body gives empty text; repeated rows give equal records.
    `source_headers` has the HTTP header fields of the response by lower-case name.
    """
    columns = pa.schema(
        [
            *((c, pa.string()) for c in ("record_type", "record_id", "refers_to", "target_uri", "date", "content_type")),
            ("source_headers", pa.map_(pa.string(), pa.string())),
            *((c, pa.string()) for c in ("payload_digest", "block_digest")),
            ("content_length", pa.int64()),
            ("content", pa.string()),
        ]
    )

    def run(batches):
        for batch in batches:
            for a, b in text_slices(batch.column(0)):
                rows = [d for r in batch.column(0)[a:b].to_pylist() for d in derive(r)]
                yield pa.RecordBatch.from_pylist(rows, columns)

    return records.select(record).mapInArrow(run, SCHEMA)


def write_warc(derivatives: DataFrame, path: str) -> None:
    """Write derivative records as gzip-compressed WARC 1.1 files, one per partition."""
    derivatives.selectExpr(
        r"""concat('WARC/1.1\r\nWARC-Type: ', record_type, '\r\nWARC-Record-ID: ', record_id,
        '\r\nWARC-Refers-To: ', refers_to, coalesce(concat('\r\nWARC-Target-URI: ', target_uri), ''),
        coalesce(concat('\r\nWARC-Date: ', date), ''), '\r\nWARC-Payload-Digest: ', payload_digest,
        '\r\nWARC-Block-Digest: ', block_digest, '\r\nContent-Type: ', content_type,
        '\r\nContent-Length: ', content_length, '\r\n\r\n', content) AS value"""
    ).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)
