"""PII formats: detection, validation, and conversion to and from digits.

Each format encodes a value as mixed-radix digits, such that any other digits with the same radices
decode to a valid value of the same length and layout.
"""

import datetime
import string
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_repeat,
    concat,
    concat_ws,
    conv,
    format_string,
    greatest,
    left,
    length,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from evenkeel.llm.columns import evaluate_once

# Days of a non-leap year, split after the 12th of each month and formatted as "MM-dd ".
_COMMON_YEAR = [datetime.date(1900, 1, 1) + datetime.timedelta(n) for n in range(365)]
_EARLY_DAYS = "".join(f"{day:%m-%d} " for day in _COMMON_YEAR if day.day <= 12)
_LATE_DAYS = "".join(f"{day:%m-%d} " for day in _COMMON_YEAR if day.day > 12)
_LEAP_DAY, _DAY_WIDTH = "02-29", len("MM-dd ")


@dataclass(frozen=True)
class PiiFormat(ABC):
    """A PII type and the regex that matches its candidate values."""

    kind: str
    pattern: str

    @abstractmethod
    def is_valid(self, value: Column) -> Column:
        """Return whether a regex match is a valid value of this type."""

    @abstractmethod
    def digits(self, value: Column) -> Column:
        """Return the identifying part of the value as an integer array."""

    def radices(self, value: Column) -> Column:
        """Return the number of possible values for each digit."""
        return array_repeat(lit(10), size(self.digits(value)))

    @abstractmethod
    def write(self, value: Column, digits: Column) -> Column:
        """Rebuild the value from the given digits, preserving its format."""


class PaymentCard(PiiFormat):
    """A card number with a valid Luhn check digit. The first digit (the network) is preserved."""

    def is_valid(self, value: Column) -> Column:
        return self._luhn_sum(_strip_non_digits(value)) % 10 == 0

    def digits(self, value: Column) -> Column:
        return _extract_digits(regexp_extract(_strip_non_digits(value), "^.(.*).$", 1))

    def write(self, value: Column, digits: Column) -> Column:
        payload = concat(left(value, lit(1)), _join_digits(digits))
        check_digit = pmod(-self._luhn_sum(concat(payload, lit("0"))), lit(10))
        return _replace_digits(value, concat(payload, check_digit.cast("string")))

    @staticmethod
    def _luhn_sum(digit_str: Column) -> Column:
        def luhn_term(digit: Column, position: Column) -> Column:
            doubled = when(digit < 5, 2 * digit).otherwise(2 * digit - 9)
            return when(position % 2 == 0, digit).otherwise(doubled)

        terms = transform(reverse(_extract_digits(digit_str)), luhn_term)
        return aggregate(terms, lit(0), lambda acc, x: acc + x)


class Iban(PiiFormat):
    """An IBAN with valid check digits. The country code and any other letters are preserved."""

    def is_valid(self, value: Column) -> Column:
        return self._remainder(value) == 1

    def digits(self, value: Column) -> Column:
        return _extract_digits(substr(_strip_non_digits(value), lit(3)))

    def write(self, value: Column, digits: Column) -> Column:
        def with_check_digits(check_digits: Column) -> Column:
            return _replace_digits(
                value, format_string("%02d%s", check_digits, _join_digits(digits))
            )

        return with_check_digits(
            98 - evaluate_once(with_check_digits(lit(0)), self._remainder)
        )

    @staticmethod
    def _remainder(value: Column) -> Column:
        rotated = concat(substr(value, lit(5)), left(value, lit(4)))
        numbers = transform(
            _extract_all(rotated, r"\w"), lambda char: conv(char, 36, 10).cast("int")
        )
        return aggregate(
            numbers,
            lit(0),
            lambda acc, n: (acc * when(n < 10, 10).otherwise(100) + n) % 97,
        )


class Phone(PiiFormat):
    """A phone number of 8 to 15 digits. The one or two world zone digits after a "+" are kept."""

    _ZONE = r"^(?:\+(?:[17]|\d\d?))?"

    def is_valid(self, value: Column) -> Column:
        return length(_strip_non_digits(value)).between(8, 15)

    def digits(self, value: Column) -> Column:
        return _extract_digits(regexp_replace(value, self._ZONE, ""))

    def write(self, value: Column, digits: Column) -> Column:
        zone = _strip_non_digits(regexp_extract(value, self._ZONE, 0))
        return _replace_digits(value, concat(zone, _join_digits(digits)))


class SocialSecurityNumber(PiiFormat):
    """A US SSN with area 1-899 (excluding 666), group 1-99 and serial 1-9999."""

    def is_valid(self, value: Column) -> Column:
        return value.rlike(r"^(?!000|666|9)\d+-(?!00)\d+-(?!0000)")

    def digits(self, value: Column) -> Column:
        area, group, serial = (_extract_numbers(value)[i] for i in range(3))
        return array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def radices(self, value: Column) -> Column:
        return lit([898, 99, 9999])

    def write(self, value: Column, digits: Column) -> Column:
        area = digits[0] + 1 + (digits[0] >= 665).cast("int")
        return format_string("%03d-%02d-%04d", area, digits[1] + 1, digits[2] + 1)


class Ipv4Address(PiiFormat):
    """An IPv4 address of four octets up to 255. Each octet keeps its number of digits."""

    def is_valid(self, value: Column) -> Column:
        return array_max(_extract_numbers(value)) <= 255

    def digits(self, value: Column) -> Column:
        return transform(
            _extract_numbers(value), lambda octet: octet - self._lowest_like(octet)
        )

    def radices(self, value: Column) -> Column:
        return transform(
            _extract_numbers(value),
            lambda n: when(n < 10, 10).when(n < 100, 90).otherwise(156),
        )

    def write(self, value: Column, digits: Column) -> Column:
        def replace_octet(old: Column, digit: Column) -> Column:
            new = digit + self._lowest_like(old.cast("int"))
            return lpad(new.cast("string"), length(old), "0")

        return array_join(
            zip_with(_extract_all(value, r"\d+"), digits, replace_octet), "."
        )

    @staticmethod
    def _lowest_like(octet: Column) -> Column:
        return when(octet < 10, 0).when(octet < 100, 10).otherwise(100)


@dataclass(frozen=True)
class Date(PiiFormat):
    """A date from 1900 to 2099 in a given layout.

    The day of the month stays within 1-12 or 13-31, so an unambiguously day-first date never gets
    the same pseudonym as a month-first date. A leap day always maps to a leap year.
    """

    layout: str

    def is_valid(self, value: Column) -> Column:
        parts = [self._part(value, name) for name in ("yyyy", "MM", "dd")]
        return F.year(concat_ws("-", *parts).try_cast("date")).between(1900, 2099)

    def digits(self, value: Column) -> Column:
        first_year, step = self._years(value)
        year = (self._part(value, "yyyy").cast("int") - first_year) / step
        day = F.position(self._day(value), self._days(value)) / _DAY_WIDTH
        return array(year, day).cast("array<int>")

    def radices(self, value: Column) -> Column:
        first_year, step = self._years(value)
        n_days = length(self._days(value)) / _DAY_WIDTH
        return array((2100 - first_year) / step, n_days).cast("array<int>")

    def write(self, value: Column, digits: Column) -> Column:
        first_year, step = self._years(value)
        day = substring(self._days(value), digits[1] * _DAY_WIDTH + 1, _DAY_WIDTH - 1)
        date = format_string("%d-%s", first_year + digits[0] * step, day)
        replacement = (
            self.layout.replace("yyyy", "$1").replace("MM", "$2").replace("dd", "$3")
        )
        return regexp_replace(date, r"(\d+)-(\d+)-(\d+)", replacement)

    def _part(self, value: Column, name: str) -> Column:
        return substring(value, self.layout.index(name) + 1, len(name))

    def _day(self, value: Column) -> Column:
        return concat_ws("-", self._part(value, "MM"), self._part(value, "dd"))

    def _days(self, value: Column) -> Column:
        """Return the days of the year that the value's day can map to."""
        early = when(self._part(value, "dd") <= "12", _EARLY_DAYS)
        return early.when(self._day(value) == _LEAP_DAY, f"{_LEAP_DAY} ").otherwise(
            _LATE_DAYS
        )

    def _years(self, value: Column) -> tuple[Column, Column]:
        """Return the first year containing the value's day and the interval between such years."""
        is_leap_day = self._day(value) == _LEAP_DAY
        return when(is_leap_day, 1904).otherwise(1900), when(is_leap_day, 4).otherwise(
            1
        )


class Email(PiiFormat):
    """An email address. Before the TLD, letters map to same-case letters and digits to digits."""

    _SYMBOLS = string.digits + string.ascii_lowercase

    def is_valid(self, value: Column) -> Column:
        return length(value) <= 254

    def digits(self, value: Column) -> Column:
        def to_digit(char: Column) -> Column:
            index = F.position(lower(char), lit(self._SYMBOLS)) - 1
            return when(index < 10, greatest(index, lit(0))).otherwise(index - 10)

        return transform(self._symbols(value), to_digit)

    def radices(self, value: Column) -> Column:
        def get_radix(char: Column) -> Column:
            return (
                when(char.rlike(r"\d"), 10)
                .when(char.rlike("[A-Za-z]"), 26)
                .otherwise(1)
            )

        return transform(self._symbols(value), get_radix)

    def write(self, value: Column, digits: Column) -> Column:
        def replace_char(old: Column, digit: Column) -> Column:
            base_char = when(old.rlike(r"\d"), "0").when(old.rlike("[a-z]"), "a")
            return F.char(
                F.ascii(base_char.when(old.rlike("[A-Z]"), "A").otherwise(old)) + digit
            )

        prefix = array_join(zip_with(self._symbols(value), digits, replace_char), "")
        return concat(prefix, substr(value, size(digits) + 1))

    @staticmethod
    def _symbols(value: Column) -> Column:
        return _extract_all(regexp_extract(value, r"^.*\.", 0), ".")


_SLASHED_DATE = r"\d\d/\d\d/\d{4}"

# In order of precedence: a value is assigned to the first format that validates it.
FORMATS = (
    Email("email", r"\w[\w.%+-]{0,63}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}"),
    Iban("iban", r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?)"),
    Ipv4Address("ipv4", r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)"),
    Date("date", r"\d{4}-\d\d-\d\d", "yyyy-MM-dd"),
    Date("date", r"\d{4}/\d\d/\d\d", "yyyy/MM/dd"),
    Date("date", r"\d\d\.\d\d\.\d{4}", "dd.MM.yyyy"),
    Date("date", _SLASHED_DATE, "MM/dd/yyyy"),
    Date("date", _SLASHED_DATE, "dd/MM/yyyy"),
    SocialSecurityNumber("ssn", r"\d{3}-\d\d-\d{4}"),
    PaymentCard(
        "card",
        r"(?<!\d\.)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})",
    ),
    Phone(
        "phone",
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+[1-9](?:\)?[ -]?\(?\d){7,14}(?![./-]\d)",
    ),
)


def _extract_all(value: Column, pattern: str) -> Column:
    return regexp_extract_all(value, lit(pattern), 0)


def _strip_non_digits(value: Column) -> Column:
    return regexp_replace(value, r"\D", "")


def _extract_digits(value: Column) -> Column:
    return _extract_all(value, r"\d").cast("array<int>")


def _extract_numbers(value: Column) -> Column:
    return _extract_all(value, r"\d+").cast("array<int>")


def _join_digits(digits: Column) -> Column:
    return array_join(digits.cast("array<string>"), "")


def _replace_digits(value: Column, digit_str: Column) -> Column:
    """Replace the digits in `value` with those in `digit_str`, in order."""
    separators = split(value, r"\d")
    interleaved = zip_with(
        separators,
        _extract_all(digit_str, r"\d"),
        lambda sep, digit: concat_ws("", sep, digit),
    )
    return array_join(interleaved, "")
