"""The e-mail address pattern and derived columns.

The project's pattern is ``[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\\.[a-zA-Z]{2,}`` (ASCII classes,
case-sensitive, all non-overlapping matches left to right). Run naively by a backtracking engine
it rescans a long run of letters without '@' from every start position, which is quadratic; a
page with tens of thousands of such letters then stalls a task.

``SAFE_EMAIL_PATTERN`` finds exactly the same matches in linear time. A match can only start where
a run of local-part characters starts (the local part must end right before the '@', and '@' is
not a local-part character, so starting later inside the same run ends at the same '@' and gives
the same verdict), or exactly where the previous match ended (``\\G``), which may lie inside such a
run. The possessive ``++`` stops the engine from giving back local-part characters that could
never end in front of an '@'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The address pattern of the project, as written by its users.
EMAIL_PATTERN = r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}"

# Same matches, linear time (see module docstring).
SAFE_EMAIL_PATTERN = r"(?:(?<![a-zA-Z0-9._%+-])|\G)[a-zA-Z0-9._%+-]++@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}"


def find_emails(text: Column) -> Column:
    """Array of every match in ``text``, in order, duplicates kept; empty for null or empty text.

    Every match holds an '@', and most pages hold none: a plain byte search for '@' decides
    first, so the pattern runs only on the few pages that can match.
    """
    t = F.coalesce(text, F.lit(""))
    found = F.regexp_extract_all(t, F.lit(SAFE_EMAIL_PATTERN), 0)
    return F.when(F.contains(t, F.lit("@")), found).otherwise(F.array().cast("array<string>"))


def email_domain(email: Column) -> Column:
    """Lower-cased text after the last '@'."""
    return F.lower(F.substring_index(email, "@", -1))


def email_hash(email: Column) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 bytes of the lower-cased address."""
    return F.sha2(F.lower(email), 256)


# Last domain labels that name a file type: a match ending in one is a file name such as
# 'logo@2x.png', not an address.
FILE_EXTENSIONS = ("png", "jpg", "jpeg", "gif", "svg", "webp", "bmp", "ico", "tif", "tiff", "pdf", "css", "js")


def address_checks(address: Column) -> Column:
    """Array of the checks a match fails, in a fixed order; empty when none fails.

    'file_name' (last domain label is a file type), 'dot_run' (two dots in a row), 'edge_dot'
    (local part starts or ends with a dot), 'hyphen_label' (a domain label starts or ends with
    '-'), 'long_local' (local part over 64 characters), 'long_domain' (domain over 253). A match
    holds exactly one '@' (neither side of the pattern admits one).
    """
    local = F.substring_index(address, "@", 1)
    domain = F.substring_index(address, "@", -1)
    last_label = F.lower(F.substring_index(domain, ".", -1))
    checks = F.array(
        F.when(last_label.isin(*FILE_EXTENSIONS), F.lit("file_name")),
        F.when(F.contains(address, F.lit("..")), F.lit("dot_run")),
        F.when(local.startswith(".") | local.endswith("."), F.lit("edge_dot")),
        F.when(domain.rlike(r"(^|\.)-|-(\.|$)"), F.lit("hyphen_label")),
        F.when(F.length(local) > 64, F.lit("long_local")),
        F.when(F.length(domain) > 253, F.lit("long_domain")),
    )
    return F.array_compact(checks)
