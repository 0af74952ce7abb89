"""Serialize and parse WARC 1.1 records (ISO 28500). Each is a separate gzip member, so it can be read independently."""

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote, urlsplit

GZIP_WBITS = 31
READ_BYTES = 8192
# Characters left unescaped in a URI, in addition to letters, digits and "_.-~".
URI_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"
DEFAULT_PORTS = {"http": 80, "https": 443}
WWW_PREFIX_PATTERN = re.compile(r"^www\d*\.")


class Record(NamedTuple):
    """A WARC record: its byte range in the file, its header fields keyed by lowercase name, and its content block."""

    offset: int
    length: int
    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block without its HTTP header."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(b"\r\n\r\n")[2] if is_http else self.block


def pack_record(fields: Mapping[str, object], block: bytes, gzip_level: int) -> bytes:
    """Serialize and compress one record, omitting fields whose value is ``None``."""
    lines = "".join(
        [f"{name}: {value}\r\n" for name, value in fields.items() if value is not None]
    )
    header = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
    return zlib.compress(b"".join([header, block, b"\r\n\r\n"]), gzip_level, GZIP_WBITS)


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from the start of a stream, one in memory at a time. Raise on a corrupt or truncated record."""
    offset, pending = 0, b""
    while pending := pending or stream.read(READ_BYTES):
        decompressor = zlib.decompressobj(GZIP_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (pending := pending or stream.read(READ_BYTES)):
                raise ValueError(
                    f"The archive ends within the record at offset {offset}."
                )
            chunks.append(decompressor.decompress(pending))
            length = length + len(pending) - len(decompressor.unused_data)
            pending = decompressor.unused_data
        header, _, body = b"".join(chunks).partition(b"\r\n\r\n")
        version, *lines = header.decode(errors="replace").split("\r\n")
        fields = {
            name.lower(): value.strip()
            for name, _, value in [line.partition(":") for line in lines]
        }
        if (
            not version.startswith("WARC/")
            or len(body) != int(fields.get("content-length", -1)) + 4
        ):
            raise ValueError(
                f"The gzip member at offset {offset} is not one WARC record."
            )
        yield Record(offset, length, fields, body[:-4])
        offset += length


def escape_uri(url: str | None) -> str:
    """Percent-encode ``url`` for use in a header field. Return ``about:blank`` if it is ``None`` or empty."""
    return quote(url or "about:blank", URI_SAFE_CHARS)


def url_key(uri: str) -> str:
    """Canonicalize a URI to a SURT-style key so equivalent URLs sort together, e.g. ``org,example)/path?a=1&b=2``.

    Scheme, ``www``, default port, fragment and case are ignored. A URI without a host is only lowercased.
    """
    try:
        parts = urlsplit(uri.lower())
        host, port = parts.hostname, parts.port
    except ValueError:
        host = port = None
    if not host:
        return uri.lower()
    host_key = ",".join(
        reversed(WWW_PREFIX_PATTERN.sub("", host.strip(".")).split("."))
    )
    host_key += "" if port in (None, DEFAULT_PORTS.get(parts.scheme)) else f":{port}"
    query = "?" + "&".join(sorted(parts.query.split("&"))) if parts.query else ""
    return f"{host_key}){parts.path or '/'}{query}"
