"""Parse HTTP responses and extract the text, title and links from HTML pages. Malformed input never raises."""

import codecs
import re
import zlib
from dataclasses import dataclass, field
from html import unescape

from candlelake.llm.warc import Headers, headers_to_dict, parse_headers

# Elements whose tags become line breaks in the extracted text.
BLOCK_ELEMENTS = frozenset(
    """address article aside blockquote body br caption dd details div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary table td th tr ul""".split()
)

# Elements that link to another resource, mapped to the attribute that holds the URL.
LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "iframe": "src",
    "img": "src",
    "script": "src",
}

# Match a comment, raw-text element, tag or declaration. An unclosed one extends to the end of the input.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
        |(script|style|template|title)(?=[\s/>])({_ATTRIBUTES})>?(.*?)(?:</\1\s*>|\Z)
        |(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?
        |[!?][^>]*+>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_HEADER_TERMINATOR = re.compile(rb"\r?\n\r?\n")
_STATUS_LINE = re.compile(r"HTTP/\S+ +(\d{3})[^\n]*", re.ASCII)
_CHUNK_SIZE = re.compile(rb"\s*+([0-9a-fA-F]{1,15})[^\n]*\n")

# The HTML standard requires the charset declaration to appear within this many bytes of the start of the page.
_CHARSET_WINDOW = 1024


@dataclass(frozen=True)
class Response:
    """A parsed HTTP response. Without a status line, the whole block is the payload and ``status`` is ``None``."""

    status: int | None
    headers: Headers
    payload: bytes

    @classmethod
    def parse(cls, block: bytes) -> "Response":
        head, *rest = (
            _HEADER_TERMINATOR.split(block, maxsplit=1)
            if block.startswith(b"HTTP/")
            else [b""]
        )
        lines = head.decode("latin-1")
        if not (status := _STATUS_LINE.match(lines)):
            return cls(None, [], block)
        headers = parse_headers(lines[status.end() :])
        body = b"".join(rest)
        is_chunked = (
            "chunked" in headers_to_dict(headers).get("transfer-encoding", "").lower()
        )
        return cls(
            int(status[1]), headers, _decode_chunked_body(body) if is_chunked else body
        )

    def content(self, max_inflated_bytes: int) -> bytes | None:
        """Decompress the payload. Return ``None`` for an unsupported encoding, corrupt data or oversized output."""
        encoding = headers_to_dict(self.headers).get("content-encoding", "").lower()
        if encoding in ("", "identity"):
            return self.payload
        for wbits in (
            (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS)
            if encoding in ("gzip", "x-gzip", "deflate")
            else ()
        ):
            decompressor = zlib.decompressobj(wbits)
            try:
                content = decompressor.decompress(self.payload, max_inflated_bytes)
            except zlib.error:
                continue
            return content if decompressor.eof else None
        return None


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked body. Some crawlers dechunk it but keep the header; such a body is returned unchanged."""
    chunks, position = [], 0
    while (size_line := _CHUNK_SIZE.match(body, position)) and (
        size := int(size_line[1], 16)
    ):
        position = size_line.end() + size
        chunks.append(body[size_line.end() : position])
    return b"".join(chunks) if chunks or size_line else body


def decode_text(content: bytes, content_type: str) -> str:
    """Decode using the BOM, the header charset or the page's declared charset, in that order, defaulting to UTF-8."""
    if content.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return content.decode("utf-16", "replace")
    charset_match = _CHARSET.search(content_type.encode()) or _CHARSET.search(
        content, 0, _CHARSET_WINDOW
    )
    if (
        charset_match
        and charset_match[1].lower() != b"utf-8"
        and not content.startswith(codecs.BOM_UTF8)
    ):
        try:
            return (
                content.decode(charset_match[1].decode(), "replace")
                .encode(errors="replace")
                .decode()
            )
        except (LookupError, UnicodeError):
            pass
    return content.decode("utf-8-sig", "replace")


@dataclass
class Page:
    """A parsed HTML page. ``text`` has one line per block, including the title, with whitespace collapsed."""

    text: str = ""
    title: str | None = None
    metas: list[dict[str, str]] = field(default_factory=list)
    links: list[dict[str, str]] = field(default_factory=list)

    @classmethod
    def parse(cls, html: str) -> "Page":
        page = cls()
        lines = _MARKUP.sub(page._read_markup, html.replace("\n", " ")).split("\n")
        page.text = "\n".join(filter(None, map(_normalize_text, filter(None, lines))))
        return page

    def _read_markup(self, markup: re.Match) -> str:
        """Record any title, meta tag or link in the matched markup, and return its replacement text."""
        raw_name, raw_attributes, content, closing, name, attributes = markup.groups("")
        name = (name or raw_name).lower()
        attributes = attributes or raw_attributes
        if name in BLOCK_ELEMENTS:
            return "\n"
        if raw_name and name == "title" and self.title is None:
            self.title = _normalize_text(content)
            return f"\n{content}\n"
        if attributes and not closing:
            if name == "meta":
                self.metas.append(_parse_attributes(attributes))
            elif name in LINK_ATTRIBUTES and (
                url := _parse_attributes(attributes).get(LINK_ATTRIBUTES[name])
            ):
                self.links.append(
                    {"path": f"{name.upper()}@/{LINK_ATTRIBUTES[name]}", "url": url}
                )
        return ""


def _unescape_html(text: str) -> str:
    return unescape(_OVERLONG_REFERENCE.sub("\ufffd", text)) if "&" in text else text


def _normalize_text(text: str) -> str:
    return " ".join(_unescape_html(text).split())


def _parse_attributes(text: str) -> dict[str, str]:
    return {
        name.lower(): _unescape_html("".join(value))
        for name, *value in _ATTRIBUTE.findall(text)
    }
