"""Parse and validate internationalized email addresses (RFC 5322, RFC 6531 and IDNA).

Splitting and validation run in the JVM. Python is only needed for Unicode normalization and IDNA conversion.
"""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    lit,
    nullif,
    pandas_udf,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    when,
)

from gradedesk.functions.appeal_rules import (
    DOMAIN_LABEL,
    LOCAL_PART_CHARACTERS,
    WHITESPACE,
    ascii_lower,
)

# Special-use top-level domains, which don't receive public email.
RESERVED_DOMAINS = ("arpa", "invalid", "local", "localhost", "onion", "test")
# RFC 2142 role mailboxes, which are always case-insensitive.
ROLE_MAILBOXES = "info marketing sales support abuse noc security postmaster hostmaster usenet news webmaster www uucp ftp".split()

# Group 1 is an unquoted display name, group 2 a quoted one and group 3 the address.
_NAMED_ADDRESS = (
    rf'(?U)\A(?:([\w\s{LOCAL_PART_CHARACTERS}]*+)|"((?:[^"\\]++|\\.)++)"\s*+)<(.+)>\z'
)
# The local part may contain any non-ASCII character except spaces, control characters and unassigned code points.
_ATOM = rf"(?:[{LOCAL_PART_CHARACTERS}]++|[^\p{{ASCII}}\p{{Z}}\p{{C}}]++)++"
_LOCAL_PART = rf"\A(?!\p{{M}}){_ATOM}(?:\.{_ATOM})*+\z"
# A label has at most 63 characters, and only Punycode labels may have hyphens in both positions 3 and 4.
_LABEL = rf"(?![^.]{{64}}|(?!xn)[^.]{{2}}--){DOMAIN_LABEL}"
_DOMAIN = rf"\A{_LABEL}(?:\.{_LABEL})++(?<=[a-z])\z"


def _trim_whitespace(text: Column) -> Column:
    return btrim(text, lit(WHITESPACE))


def extract_display_name(text: Column) -> Column:
    """Return the display name from `Name <address>` or `"Name" <address>`, or null if there is none."""
    unquoted, quoted = (
        regexp_extract(_trim_whitespace(text), _NAMED_ADDRESS, group)
        for group in (1, 2)
    )
    return nullif(
        concat(_trim_whitespace(unquoted), regexp_replace(quoted, r"\\(.)", "$1")),
        lit(""),
    )


def extract_address(text: Column) -> Column:
    """Extract the address, removing any display name, angle brackets and surrounding whitespace."""
    return _trim_whitespace(
        regexp_replace(_trim_whitespace(text), _NAMED_ADDRESS, "$3")
    )


def is_internationalized(address: Column) -> Column:
    """Check whether the address contains non-ASCII characters or Punycode labels."""
    return address.rlike(r"[^\p{ASCII}]|[@.][xX][nN]--")


def parse_ascii_address(address: Column) -> Column:
    """Parse a non-internationalized address into a struct of `mailbox`, `domain` and `ascii_domain`."""
    domain = ascii_lower(substring_index(address, "@", -1))
    local_part = substring_index(address, "@", 1)
    return struct(
        local_part.alias("mailbox"),
        domain.alias("domain"),
        domain.alias("ascii_domain"),
    )


def parse_unicode_address(address: Column) -> Column:
    """Parse an address into an NFC-normalized `mailbox` and the Unicode and ASCII forms of its domain.

    Both forms are null if the domain is invalid under IDNA 2008. The `idna` package is only required on
    executors that validate internationalized addresses.
    """

    def convert_domain(domain: str) -> tuple[str, str]:
        import idna

        encoded = idna.encode(domain, uts46=True)
        return idna.decode(encoded), encoded.decode()

    def parse_address(text: str) -> tuple[str, str | None, str | None]:
        local_part, _at_sign, domain = text.rpartition("@")
        try:
            domain_forms = convert_domain(domain)
        except ValueError:
            domain_forms = (None, None)
        return unicodedata.normalize("NFC", local_part), *domain_forms

    @pandas_udf("mailbox string, domain string, ascii_domain string")
    def split_addresses(addresses: pd.Series) -> pd.DataFrame:
        non_null = addresses.dropna()
        parsed_pdf = pd.DataFrame(
            map(parse_address, non_null),
            non_null.index,
            ["mailbox", "domain", "ascii_domain"],
            dtype=object,
        )
        return parsed_pdf.reindex(addresses.index)

    return split_addresses(address)


def normalize_local_part(local_part: Column) -> Column:
    """Lowercase role mailboxes and leave other local parts unchanged."""
    return when(
        ascii_lower(local_part).isin(ROLE_MAILBOXES), ascii_lower(local_part)
    ).otherwise(local_part)


def is_valid_local_part(local_part: Column) -> Column:
    """Check whether the local part is an unquoted dot-atom: runs of allowed characters separated by single dots."""
    return local_part.rlike(_LOCAL_PART)


def is_valid_hostname(ascii_domain: Column) -> Column:
    """Check whether the domain is a multi-label hostname whose top-level label ends in a letter."""
    return coalesce(ascii_domain.rlike(_DOMAIN), lit(False))


def is_reserved_domain(ascii_domain: Column) -> Column:
    """Check whether the top-level domain is reserved for special use."""
    return substring_index(ascii_domain, ".", -1).isin(*RESERVED_DOMAINS)
