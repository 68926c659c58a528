"""Extract URLs from raw record text and parse commit URLs."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    contains,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rlike,
    split,
    substring_index,
    when,
)


class CodeHost(NamedTuple):
    """The commit URL format of a code host. Path segment indexes are 1-based."""

    vcs: str
    domain: str
    commit_word: str
    hash_segment: int
    needs_commit_word: bool


# Matched against a URL's authority in this order.
CODE_HOSTS = (
    CodeHost("GitHub", "github.com", "commit", hash_segment=4, needs_commit_word=True),
    CodeHost("GitLab", "gitlab.com", "commit", hash_segment=5, needs_commit_word=False),
    CodeHost(
        "Bitbucket", "bitbucket.org", "commits", hash_segment=4, needs_commit_word=True
    ),
)
CODE_HOST_DOMAINS = tuple(host.domain for host in CODE_HOSTS)

_URL_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)([^?#]*)"


def extract_urls(content: Column | str) -> Column:
    """Extract every ``"url"`` value from raw text, which need not be valid JSON. Escapes are not decoded."""
    return regexp_extract_all(content, lit(r'"url"\s*:\s*(?="([^"\n]*)")'), 1)


def has_commit_url(content: Column | str) -> Column:
    """Check whether any URL that ``extract_urls`` would return contains ``commit``, without building the array."""
    url_contains_commit = rlike(
        content, lit(r'"url"\s*:\s*"(?>[^"\n]*?commit)[^"\n]*+"')
    )
    return contains(content, lit("commit")) & url_contains_commit


def authority(url: Column | str) -> Column:
    """Extract the authority between ``scheme://`` and the path, or an empty string if the URL does not match."""
    return regexp_extract(url, _URL_PATTERN, 1)


def path_segments(url: Column | str) -> Column:
    """Split the path on ``/``, dropping the last segment's ``;`` parameters. Element 0 is always empty."""
    return split(
        regexp_replace(regexp_extract(url, _URL_PATTERN, 2), r";[^/]*\z", ""), "/"
    )


def strip_query_and_fragment(url: Column | str) -> Column:
    """Truncate the URL before its first ``?`` or ``#``."""
    return substring_index(substring_index(url, "#", 1), "?", 1)


def vcs_name(url_authority: Column) -> Column:
    """Return the name of the first code host whose domain appears in the authority, or null."""
    return coalesce(
        *[when(url_authority.contains(host.domain), host.vcs) for host in CODE_HOSTS]
    )


def project_url(url: Column | str, url_authority: Column, segments: Column) -> Column:
    """Build ``scheme://authority/owner/name``, or return null if the path has fewer than two segments."""
    scheme = lower(substring_index(url, ":", 1))
    slash = lit("/")
    return concat(
        scheme,
        lit("://"),
        url_authority,
        slash,
        get(segments, 1),
        slash,
        get(segments, 2),
    )


def commit_hash(vcs: Column, segments: Column, strict: bool = False) -> Column:
    """Extract the commit hash from the host-specific path segment, or return null.

    Unless ``strict`` is set, GitLab URLs are parsed by position only, so issue numbers are accepted as hashes.
    """
    candidates = []
    for host in CODE_HOSTS:
        matches = vcs == host.vcs
        if strict or host.needs_commit_word:
            matches &= get(segments, host.hash_segment - 1) == host.commit_word
        candidates.append(when(matches, get(segments, host.hash_segment)))
    return coalesce(*candidates)
