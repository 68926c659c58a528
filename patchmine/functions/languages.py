"""Language detection by file extension."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    str_to_map,
    substring_index,
    try_element_at,
)

UNKNOWN_LANGUAGE = "Unknown"

# Maps lowercase file extensions to language labels.
LANGUAGE_BY_EXTENSION = {
    "c": "C",
    "h": "C",
    "cpp": "C++",
    "hpp": "C++",
    "java": "Java",
    "py": "Python",
    "js": "JavaScript",
    "html": "HTML",
    "htm": "HTML",
    "css": "CSS",
    "php": "PHP",
    "rb": "Ruby",
    "swift": "Swift",
    "cs": "C#",
    "vb": "Visual Basic",
    "go": "Go",
    "rust": "Rust",
    "ts": "TypeScript",
    "dart": "Dart",
    "pl": "Perl",
    "lua": "Lua",
    "sh": "Shell script",
    "ps1": "PowerShell script",
    "jsx": "JSX",
    "tsx": "TypeScript with JSX",
    "r": "R",
    "scala": "Scala",
    "jl": "Julia",
    "matlab": "MATLAB",
    "asm": "Assembly",
    "sql": "SQL",
    "kt": "Kotlin",
    "vue": "Vuejs",
    "scss": "SASS",
    "sass": "SASS",
    "txt": "txt",
    "md": "Markdown",
    "json": "JSON",
    "xml": "XML",
    "yml": "YAML",
    "yaml": "YAML",
    "ini": "INI",
    "cfg": "INI",
    "conf": "INI",
    "properties": "INI",
    "toml": "TOML",
}


def extension(file_path: Column | str) -> Column:
    """Return the lowercased text after the last ``.``, or the whole lowercased path if it has no dot."""
    return lower(substring_index(file_path, ".", -1))


def language(file_path: Column | str, extra: Mapping[str, str] | None = None) -> Column:
    """Look up the language label for a path. ``extra`` maps additional lowercase extensions to labels."""
    labels = {**LANGUAGE_BY_EXTENSION, **(extra or {})}
    # Pass a single literal that Catalyst constant-folds into a map, avoiding a JVM call for every key and value.
    entries = "\n".join(f"{suffix}\t{label}" for suffix, label in labels.items())
    lookup = str_to_map(lit(entries), lit("\n"), lit("\t"))
    return coalesce(try_element_at(lookup, extension(file_path)), lit(UNKNOWN_LANGUAGE))
