"""Column expressions for parsing URLs."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from modelmill.llm.frames import null_to_empty

# Common second-level labels under country-code TLDs, as in co.uk and com.br.
SECOND_LEVEL_LABELS = (
    "ac",
    "co",
    "com",
    "edu",
    "go",
    "gob",
    "gov",
    "ne",
    "net",
    "or",
    "org",
)

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def extract_host(url: str | Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing ASCII only. Empty if absent."""
    host = F.regexp_extract(null_to_empty(url), _HOST_AND_PATH, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: str | Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if absent."""
    return F.regexp_extract(null_to_empty(url), _HOST_AND_PATH, 2)


def extract_domain_parts(
    host: Column, suffixes: Sequence[str] = ()
) -> dict[str, Column]:
    """Extract a host's registered ``domain`` and public ``suffix``, ignoring any user info, port and trailing dot.

    ``suffixes`` adds two-label public suffixes, such as those of hosting services. An IP address is returned as the
    domain, with an empty suffix.
    """
    hostname = F.regexp_replace(
        F.substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", ""
    )
    is_ip = hostname.rlike(r"^([0-9.]+\z|\[)")
    last_two = F.substring_index(hostname, ".", -2)
    has_two_label_suffix = last_two.rlike(
        rf"^({'|'.join(SECOND_LEVEL_LABELS)})\.[a-z]{{2}}\z"
    ) | last_two.isin(list(suffixes))
    return {
        "domain": F.when(is_ip, hostname)
        .when(has_two_label_suffix, F.substring_index(hostname, ".", -3))
        .otherwise(last_two),
        "suffix": F.when(is_ip, "")
        .when(has_two_label_suffix, last_two)
        .otherwise(F.substring_index(hostname, ".", -1)),
    }
