"""Column expressions that read search terms, phrases and product ids from URLs.

All rules are built from Spark's own string functions; none needs Python at run
time. Cheap literal tests (``contains``, ``endswith``, ``instr``) run first so
that the regular expressions only see the few rows that can match.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickscope.config import CLICK_SUFFIX, SITE_ORIGIN, TERM_DELIMITERS

# Java regex character class of the term delimiters (escaped where a class needs it).
_DELIM_CLASS = "".join("\\" + c if c in "\\^-[]&" else c for c in TERM_DELIMITERS)

# Whole-URL shape of a search page: the last "/s/" wins, ".htm" must end the text.
SEARCH_PAGE_PATTERN = r"\A.*/s/(.*)\.htm\z"

# Characters that Java's "." does not match: \n, \r, U+0085, U+2028, U+2029.
_LINE_TERMINATORS = "[\\n\\r\\u0085\\u2028\\u2029]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def search_marker(base_url: str = SITE_ORIGIN) -> str:
    """The literal that introduces a wrapped search request, e.g. ``uri=http://shop.example/s/``."""
    return f"uri={base_url}/s/"


def is_search_hit(uri: Column | str, base_url: str = SITE_ORIGIN) -> Column:
    """True when the URL contains ``{base}/s/`` anywhere (literal, case-sensitive)."""
    return _col(uri).contains(f"{base_url}/s/")


def _term_text(uri: Column | str, base_url: str) -> tuple[Column, Column]:
    """Position of the first search marker, and the text after it up to the next marker."""
    u = _col(uri)
    marker = search_marker(base_url)
    pos = F.instr(u, marker)
    tail = F.substring_index(F.substr(u, pos + F.lit(len(marker))), marker, 1)
    return pos, tail


def has_search_term(uri: Column | str, base_url: str = SITE_ORIGIN) -> Column:
    """True when ``search_term`` is not null; false for a null URL. Cheaper than the term itself."""
    pos, tail = _term_text(uri, base_url)
    return F.coalesce((pos > 0) & tail.rlike(f"[^{_DELIM_CLASS}]"), F.lit(False))


def search_term(uri: Column | str, base_url: str = SITE_ORIGIN) -> Column:
    """First token of a wrapped search request, case kept, or null.

    The text after the first ``uri={base}/s/`` up to the next such marker (or
    the end) is cut before the first delimiter. The result is null when the
    marker is absent or that text holds no character other than delimiters; a
    text that starts with a delimiter gives the empty term.
    """
    pos, tail = _term_text(uri, base_url)
    term = F.regexp_extract(tail, f"^[^{_DELIM_CLASS}]*", 0)
    return F.when((pos > 0) & tail.rlike(f"[^{_DELIM_CLASS}]"), term)


def search_page_query(uri: Column | str) -> Column:
    """The ``(.*)`` of ``.*/s/(.*)\\.htm`` when it matches the entire URL, else null.

    Java's ``.`` matches anything but a line terminator, so the whole-URL match
    exists exactly when the URL ends with ``.htm``, contains ``/s/`` and holds
    no line terminator; greedy matching makes the capture the text between the
    last ``/s/`` and the final ``.htm``. Written with literal string functions,
    so no regular expression runs over the (possibly long) URL.
    """
    u = _col(uri)
    after_last = F.substring_index(u, "/s/", -1)
    captured = F.substr(after_last, F.lit(1), F.length(after_last) - F.lit(len(".htm")))
    shaped = u.endswith(".htm") & u.contains("/s/") & ~u.rlike(_LINE_TERMINATORS)
    return F.when(shaped, captured)


def search_phrase(uri: Column | str) -> Column:
    """Whole query of a search-page URL, lower-cased, or null.

    The entire URL must match ``.*/s/(.*)\\.htm`` (greedy, so the last ``/s/``
    wins; nothing may follow ``.htm``). One leading ``cat-<digits>/`` is removed,
    the text before the next ``/`` is kept, and it is lower-cased last. Nothing
    is URL-decoded.
    """
    no_category = F.regexp_replace(search_page_query(uri), r"^cat-[0-9]*/", "")
    return F.lower(F.substring_index(no_category, "/", 1))


def product_id(uri: Column | str) -> Column:
    """Second-to-last ``/`` segment of a URL, trailing slashes ignored, or null.

    ``null`` when the URL is null or has fewer than two segments; the segment
    may be empty (``http://shop.example`` gives ``""``).
    """
    trimmed = F.rtrim(_col(uri), F.lit("/"))
    return F.when(
        trimmed.contains("/"),
        F.substring_index(F.substring_index(trimmed, "/", -2), "/", 1),
    )


def is_product_click(uri: Column | str) -> Column:
    """True when the URL ends with ``/direct.htm`` (case-sensitive, any host)."""
    return _col(uri).endswith(CLICK_SUFFIX)


def encode_phrase(keyword: Column | str) -> Column:
    """The URL form of a keyword: every space (U+0020 only) becomes ``+``."""
    return F.replace(_col(keyword), F.lit(" "), F.lit("+"))
