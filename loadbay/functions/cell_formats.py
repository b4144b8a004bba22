"""Render numeric cell values as display text using spreadsheet number format codes."""

from __future__ import annotations

import operator
import re
from collections.abc import Callable
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

# All dates are loaded as MM-dd-yyyy HH:mm:ss, regardless of the cell's date format.
DATE_OUTPUT_FORMAT = "%m-%d-%Y %H:%M:%S"

_TOKEN = re.compile(r'"[^"]*"|[\\_*].|\[[^\]]*\]|general|e[+-]|.', re.I | re.S)
_DATE_TOKEN = re.compile(r"[ymdhs]", re.I)
_ELAPSED_TOKEN = re.compile(r"\[(h+|m+|s+)\]", re.I)
_DURATION_PART = re.compile(
    r'"([^"]*)"|\\(.)|\[(h+|m+|s+)\]|(h+|m+|s+)|(\.0+)|\[.*?\]|_.|;.*', re.I
)
_SECONDS_PER_UNIT = {"h": 3600, "m": 60, "s": 1}
_CONDITION = re.compile(r"\[(<=|>=|<>|<|>|=) *(-?\d*\.?\d+)\]")
_FRACTION = re.compile(r"(.*?)([0#?]+)/([1-9]\d*|[0#?]+)(.*)", re.S)
_COMPARISON_OPERATORS = {
    "<": operator.lt,
    "<=": operator.le,
    "=": operator.eq,
    "<>": operator.ne,
    ">=": operator.ge,
    ">": operator.gt,
}
_LITERAL, _GENERAL = "\0", "\1"


def build_number_formatter(
    format_code: str, date_1904: bool = False
) -> Callable[[float], str]:
    """Return a function that formats numbers with ``format_code``, omitting alignment padding."""
    sections = [_FormatSection()]
    tokens = _TOKEN.findall(format_code or "General")
    if any(map(_ELAPSED_TOKEN.fullmatch, tokens)):
        return lambda days: _format_duration(days, format_code)
    for token in tokens:
        if _DATE_TOKEN.fullmatch(token):
            return lambda serial: _format_date(serial, date_1904)
        if token == ";":
            sections.append(_FormatSection())
        else:
            sections[-1].add(token)
    if len(sections) > 1 and sections[-1].is_for_text:
        sections.pop()
    return lambda number: _format_number(Decimal(repr(number)), sections[:3])


class _FormatSection:
    """One section of a format code. Literals are markers in ``mask``, substituted last."""

    def __init__(self):
        self.mask = ""
        self.literals = []
        self.condition = None
        self.is_for_text = False

    def add(self, token: str) -> None:
        if condition := _CONDITION.fullmatch(token):
            self.condition = _COMPARISON_OPERATORS[condition[1]], Decimal(condition[2])
        elif token.lower() in ("general", "@"):
            self.mask += _GENERAL
            self.is_for_text = token == "@"
        elif token.startswith(('"', "\\", "*", "[$")):
            self.mask += _LITERAL
            literal_by_prefix = {'"': token[1:-1], "[": token[2:-1].partition("-")[0]}
            self.literals.append(literal_by_prefix.get(token[0], token[1:]))
        elif token[0] not in "_[":
            self.mask += token

    def show(self, magnitude: Decimal) -> str:
        magnitude = magnitude.scaleb(2 * self.mask.count("%"))
        if _GENERAL in self.mask:
            return self.mask.replace(_GENERAL, f"{magnitude.normalize():f}")
        if "/" in self.mask and (fraction := _FRACTION.fullmatch(self.mask)):
            return _format_fraction(magnitude, *fraction.groups())
        if len(parts := re.split("([Ee])([+-])", self.mask)) == 4:
            return _format_scientific(magnitude, *parts)
        return _format_fixed_point(magnitude, self.mask)


def _format_number(number: Decimal, sections: list[_FormatSection]) -> str:
    sign_conditions = [
        (operator.gt if len(sections) == 3 else operator.ge, 0),
        (operator.lt, 0),
    ]
    section = sections[-1]
    for candidate, default in zip(sections[:-1], sign_conditions):
        compare, threshold = candidate.condition or default
        if compare(number, threshold):
            section = candidate
            break
    text = section.show(abs(number))
    has_own_sign = section is not sections[0] and sections[0].condition is None
    sign = "-" if number < 0 and not has_own_sign and re.search("[1-9]", text) else ""
    for literal in section.literals:
        text = text.replace(_LITERAL, literal, 1)
    return sign + text.strip(" ")


def _round_to_scaled_int(number: Decimal, scale: int = 0) -> int:
    return int(number.scaleb(scale).to_integral_value(ROUND_HALF_UP))


def _count_placeholders(mask: str) -> int:
    return mask.count("0") + mask.count("#") + mask.count("?")


def _fill_placeholders(mask: str, digits: str) -> str:
    """Fill digit placeholders from right to left; the leftmost takes all remaining digits."""
    parts, remaining = [], _count_placeholders(mask)
    for char in reversed(mask):
        if char in "0#?":
            remaining -= 1
            digits, digit = (digits[:-1], digits[-1:]) if remaining else ("", digits)
            parts.append(digit or ("0" if char == "0" else ""))
        else:
            parts.append(char)
    return "".join(reversed(parts))


def _format_fixed_point(magnitude: Decimal, mask: str) -> str:
    if scaling_commas := re.search(r"(?<=[0#?]),++(?![0#?])", mask):
        magnitude = magnitude.scaleb(-3 * len(scaling_commas[0]))
        mask = mask[: scaling_commas.start()] + mask[scaling_commas.end() :]
    int_mask, point, frac_mask = mask.partition(".")
    scale = _count_placeholders(frac_mask)
    int_part, frac_part = divmod(_round_to_scaled_int(magnitude, scale), 10**scale)
    int_mask, num_separators = re.subn(r"(?<=[0#?]),(?=[0#?])", "", int_mask)
    if scale and not _count_placeholders(int_mask):
        int_mask += "#"
    int_text = _fill_placeholders(int_mask, str(int_part or ""))
    if num_separators:
        int_text = re.sub(r"(?<=\d)(?=(\d{3})+(?!\d))", ",", int_text)
    return (
        int_text
        + point
        + _fill_placeholders(
            frac_mask[::-1], f"{frac_part:0{scale}}".rstrip("0")[::-1]
        )[::-1]
    )


def _format_scientific(
    magnitude: Decimal, mantissa_mask: str, exp_symbol: str, sign: str, exp_mask: str
) -> str:
    int_mask, _, frac_mask = mantissa_mask.partition(".")
    width = _count_placeholders(int_mask)
    scale = _count_placeholders(frac_mask)
    step = width if "#" in int_mask else 1
    exponent = (magnitude.adjusted() - width + step) // step * step if magnitude else 0
    if _round_to_scaled_int(magnitude.scaleb(-exponent), scale) >= 10 ** (
        width + scale
    ):
        exponent += step
    exp_text = ("-" if exponent < 0 else sign.strip("-")) + _fill_placeholders(
        exp_mask, str(abs(exponent))
    )
    return (
        _format_fixed_point(magnitude.scaleb(-exponent), mantissa_mask)
        + exp_symbol
        + exp_text
    )


def _format_fraction(
    magnitude: Decimal, int_mask: str, _numer_mask: str, denom_mask: str, suffix: str
) -> str:
    if denom_mask[0] in "0#?":
        nearest = Fraction(magnitude).limit_denominator(10 ** len(denom_mask) - 1)
        numerator, denominator = nearest.as_integer_ratio()
    else:
        numerator = _round_to_scaled_int(magnitude * int(denom_mask))
        denominator = int(denom_mask)
    int_part, numerator = (
        divmod(numerator, denominator)
        if _count_placeholders(int_mask)
        else (0, numerator)
    )
    if numerator or not _count_placeholders(int_mask):
        return f"{_format_fixed_point(Decimal(int_part), int_mask)}{numerator}/{denominator}{suffix}"
    return (
        _format_fixed_point(Decimal(int_part), int_mask)
        if int_part
        else _fill_placeholders(int_mask, "0")
    ).rstrip() + suffix


def _format_duration(days: float, format_code: str) -> str:
    """Format elapsed time. The bracketed unit doesn't wrap: 1.5 with ``[h]:mm`` is ``36:00``."""
    scale = (
        len(frac_match[1]) if (frac_match := re.search(r"\.(0+)", format_code)) else 0
    )
    seconds, fraction = divmod(
        _round_to_scaled_int(abs(Decimal(repr(days))) * 86400, scale), 10**scale
    )

    def format_token(match: re.Match) -> str:
        quoted, escaped, elapsed_unit, clock_unit, frac_mask = match.groups("")
        if unit := (elapsed_unit or clock_unit).lower():
            count = seconds // _SECONDS_PER_UNIT[unit[0]]
            return f"{count % 60 if clock_unit else count:0{len(unit)}}"
        return f".{fraction:0{scale}}" if frac_mask else quoted + escaped

    return "-" * (days < 0) + _DURATION_PART.sub(format_token, format_code)


def _format_date(serial: float, date_1904: bool) -> str:
    # The 1900 date system treats 1900 as a leap year: serial 60 is the nonexistent 29 February.
    epoch = (
        datetime(1904, 1, 1)
        if date_1904
        else datetime(1899, 12, 31 if serial < 61 else 30)
    )
    seconds = _round_to_scaled_int(Decimal(repr(serial)) * 86400)
    if not 0 <= seconds <= (datetime.max - epoch) // timedelta(seconds=1):
        return build_number_formatter("General")(serial)
    return (epoch + timedelta(seconds=seconds)).strftime(DATE_OUTPUT_FORMAT)
