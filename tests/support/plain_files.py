"""Record-by-record reference readers and writers for delivery files, using only the standard library."""

from __future__ import annotations

import codecs
import csv
import io
import math
import re
import struct
from collections.abc import Iterator, Sequence
from decimal import Decimal, InvalidOperation

MEASURE_PREFIXES = ("POP", "HHP", "GQ", "HU", "OHU")


def build_dbase_file(
    fields: Sequence[tuple[str, str, int]],
    records: Sequence[Sequence[str]],
    encoding: str = "utf-8",
    deleted: Sequence[int] = (),
    eof_marker: bytes = b"\x1a",
) -> bytes:
    """Build a dBase III file from (name, type, width) fields. ``deleted`` lists 1-based record numbers."""
    sizes = (
        len(records),
        33 + 32 * len(fields),
        1 + sum(width for _, _, width in fields),
    )
    content = struct.pack("<4BIHH20x", 3, 117, 1, 1, *sizes)
    content += b"".join(
        struct.pack("<11sc4xB15x", name.encode(), kind.encode(), width)
        for name, kind, width in fields
    )
    content += b"\r"
    for record_number, record in enumerate(records, 1):
        content += b"*" if record_number in deleted else b" "
        for (_, kind, width), value in zip(fields, record, strict=True):
            content += (bytes.rjust if kind == "N" else bytes.ljust)(
                value.encode(encoding), width
            )
    return content + eof_marker


def build_estimates_file(
    years: Sequence[int], records: Sequence[Sequence[object]]
) -> bytes:
    """Build a wide-format estimates CSV. Each record is a block ID followed by the five measures for each year."""
    header = ["GEOID10", "COUNTYFP10", *(f"DISTRICT{i}" for i in range(25))]
    header += [f"{prefix}{year}" for year in years for prefix in MEASURE_PREFIXES]
    text = io.StringIO()
    csv.writer(text).writerows(
        [header, *([block, "001", *["07"] * 25, *values] for block, *values in records)]
    )
    return text.getvalue().encode()


def parse_dbase_fields(content: bytes) -> list[tuple[str, bytes, int]] | None:
    """Return the lowercase name, type and width of each field, or None if the file is truncated."""
    if len(content) < 32:
        return None
    n_records, header_size, record_size = struct.unpack("<IHH", content[4:12])
    if len(content) < header_size + n_records * record_size:
        return None
    fields = (
        struct.unpack("<11sc4xB15x", content[offset : offset + 32])
        for offset in range(32, header_size - 32, 32)
    )
    return [
        (name.rstrip(b"\0").decode().lower(), kind, width)
        for name, kind, width in fields
    ]


def read_headers(content: bytes, encoding: str) -> Iterator[tuple]:
    if (fields := parse_dbase_fields(content)) is not None:
        yield ([name for name, *_ in fields],)


def read_fields(content: bytes, encoding: str) -> Iterator[tuple]:
    for record_number, record in read_dbase(content, encoding):
        yield record_number, [(name, _text(value)) for name, value in record.items()]


def read_dbase(content: bytes, encoding: str) -> Iterator[tuple[int, dict]]:
    if (fields := parse_dbase_fields(content)) is None:
        return
    n_records, header_size, record_size = struct.unpack("<IHH", content[4:12])
    for index in range(n_records):
        record = io.BytesIO(content[header_size + index * record_size :][:record_size])
        if record.read(1) == b"*":
            continue
        values = {}
        for name, kind, width in fields:
            text = record.read(width).decode(encoding).strip(" ") or None
            values[name] = _parse_number(text) if kind == b"N" else text
        yield index + 1, values


def read_parcels(content: bytes, encoding: str) -> Iterator[tuple]:
    columns = (
        "parcel_id",
        "geoid10",
        "cntyname",
        "juris",
        "anxcity",
        "add_remove",
        "code",
    )
    for record_number, record in read_dbase(content, encoding):
        yield record_number, *map(record.get, columns), _text(
            record.get("cityid")
        ), record.get("filter")


def read_reviews(kind: str, content: bytes, encoding: str) -> Iterator[tuple]:
    for record_number, record in read_dbase(content, encoding):
        if kind == "centroids":
            labels = (
                record.get("cntyname"),
                record.get("code", record.get("juris")),
                _text(record.get("cityid")),
            )
        else:
            labels = (
                record.get("bcounty"),
                record.get("bsecfield"),
                record.get("bsecfield2"),
            )
        if record.get("geoid10") and (kind == "centroids" or record.get("gqyes") == 1):
            yield record_number, kind, record["geoid10"], *labels


def read_buildings(content: bytes, encoding: str) -> Iterator[tuple]:
    header, *records = _read_csv(content, encoding)
    for fields in records:
        record = {
            name: value.strip(" ")
            for name, value in zip(header, fields)
            if value.strip(" ") not in ("", "NA")
        }
        building_id, parcel_id, units = (
            record.get(name)
            for name in ("building_id", "parcel_id", "residential_units")
        )
        if len(fields) != len(header):
            yield "malformed", None, None, None, None
        elif (
            building_id is None
            or not _fits_in_bits(building_id, 63)
            or not _fits_in_bits(parcel_id, 63)
        ):
            yield "bad_id", None, None, None, None
        elif not _fits_in_bits(units, 31):
            yield "bad_units", None, None, None, None
        else:
            yield "ok", *map(
                _parse_number, (building_id, parcel_id, units)
            ), record.get("building_type")


def read_estimates(content: bytes, encoding: str) -> Iterator[tuple]:
    header, *records = _read_csv(content, encoding)
    for fields in records:
        record = dict(zip(header, fields))
        if len(fields) == len(header) and record["GEOID10"]:
            for year in {int(name[-4:]) for name in header[27:]}:
                measures = (
                    _parse_measure(record[f"{prefix}{year}"])
                    for prefix in MEASURE_PREFIXES
                )
                yield record["GEOID10"], record["COUNTYFP10"], year, *measures


def _read_csv(content: bytes, encoding: str) -> list[list[str]]:
    text = content.removeprefix(codecs.BOM_UTF8).decode(encoding)
    return [
        fields for fields in csv.reader(io.StringIO(text, newline="")) if fields
    ] or [[]]


def _fits_in_bits(text: str | None, bits: int) -> bool:
    return text is None or (
        re.fullmatch("[0-9]+", text) is not None and int(text) < 2**bits
    )


def _parse_number(text: str | None) -> int | Decimal | None:
    try:
        number = Decimal(text or "")
    except InvalidOperation:
        return None
    return int(number) if number == int(number) else number.normalize()


def _parse_measure(text: str) -> float | None:
    try:
        return float(text) if math.isfinite(float(text)) else None
    except ValueError:
        return None


def _text(value: object) -> str | None:
    return None if value is None else str(value)
