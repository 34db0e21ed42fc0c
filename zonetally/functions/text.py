"""Conversions between raw bytes, text, labels and numbers, returned as SQL strings so they can be nested."""

from __future__ import annotations

_DECIMAL_OR_EXPONENT = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"

# Windows-1252 matches Latin-1 except for bytes 0x80 to 0x9F; of the two, Spark only decodes Latin-1.
_DIFFERING_BYTES = bytes(range(0x80, 0xA0))
_LATIN_1_CHARS = _DIFFERING_BYTES.decode("latin-1")
_WINDOWS_1252_CHARS = _DIFFERING_BYTES.decode("windows-1252", errors="replace")


def format_number_label(number: str) -> str:
    """Format a number as a label (12.0 as '12', 2.5 as '2.5'), using scientific notation only beyond the bigint range."""
    as_bigint = f"try_cast({number} AS bigint)"
    return f"""CASE WHEN {number} = {as_bigint} THEN string({as_bigint}) WHEN {as_bigint} IS NULL THEN string({number})
        ELSE format_number({number}, '0.{"#" * 20}') END"""


def parse_measure(text: str) -> str:
    """Parse decimal or scientific notation as a finite double, returning null for any other input."""
    number = f"try_cast({text} AS double)"
    return f"if({text} RLIKE r'{_DECIMAL_OR_EXPONENT}' AND abs({number}) < double('inf'), {number}, NULL)"


def parse_count(text: str, sql_type: str) -> str:
    """Parse a digits-only string as ``sql_type``, returning null on invalid input or overflow."""
    return rf"if({text} RLIKE r'^[0-9]+\z', try_cast({text} AS {sql_type}), NULL)"


def decode_bytes(content: str, encoding: str) -> str:
    """Bytes as text, where ``encoding`` is a column that holds 'utf-8' or 'windows-1252'.

    Plain ASCII, which is most of any file, needs no decoding. Bytes that the encoding does not
    define become U+FFFD, and any other encoding fails the job.
    """
    return rf"""CASE WHEN (string({content}) RLIKE r'[^\x00-\x7F]') IS NOT TRUE THEN string({content})
        WHEN lower({encoding}) = 'utf-8' THEN make_valid_utf8(string({content}))
        WHEN lower({encoding}) = 'windows-1252'
            THEN translate(decode(binary({content}), 'ISO-8859-1'), '{_LATIN_1_CHARS}', '{_WINDOWS_1252_CHARS}')
        ELSE raise_error(concat('Unsupported text encoding: ', {encoding})) END"""


def byte_slices(content: str, chunk_size: str) -> str:
    """Split binary content into an array of ``chunk_size``-byte chunks, returning null for empty input."""
    chunks = f"transform(sequence(1, length(whole), int({chunk_size})), at -> substring(whole, at, int({chunk_size})))"
    return let("whole", content, f"CASE WHEN length(whole) > 0 THEN {chunks} END")


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` in ``body``. Inside lambdas, Spark would otherwise recompute or copy the value at each use."""
    return f"transform(array({value}), {name} -> {body})[0]"
