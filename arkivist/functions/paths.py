"""Column expressions for document paths.

All paths are relative, '/'-separated and compared byte-exact: nothing here
trims, folds case or normalises Unicode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stem rule: drop the last '.suffix' unless its dot is the name's first character.
STEM_PATTERN = r"(?s)^(.+)\.[^.]*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _cell(c: Column | str) -> Column:
    """A path cell as text; a null or empty cell adds nothing."""
    return F.coalesce(_col(c), F.lit(""))


def raw_reference_path(folder: Column | str = "c26", prefix: Column | str = "c27",
                       number: Column | str = "c28", suffix: Column | str = "c29") -> Column:
    """folder + '/' + prefix + number + '.' + suffix, exactly as the four cells give it.

    A null or empty suffix still leaves the dot; a missing folder leaves a leading '/'.
    """
    ext = F.when(F.coalesce(F.length(_col(suffix)), F.lit(0)) > 0,
                 F.concat(F.lit("."), _col(suffix))).otherwise(F.lit("."))
    return F.concat(_cell(folder), F.lit("/"), _cell(prefix), _cell(number), ext)


def normalize_path(raw: Column | str) -> Column:
    """Fold runs of '/' into one and drop a leading '/', giving the listing's form."""
    return F.regexp_replace(F.regexp_replace(_col(raw), "/+", "/"), "^/", "")


def reference_path(folder="c26", prefix="c27", number="c28", suffix="c29") -> Column:
    return normalize_path(raw_reference_path(folder, prefix, number, suffix))


def base_name(path: Column | str) -> Column:
    """Text after the last '/' (the whole path when there is none)."""
    return F.substring_index(_col(path), "/", -1)


def dir_name(path: Column | str) -> Column:
    """Text before the last '/', '' when there is none."""
    return F.regexp_extract(_col(path), r"(?s)^(.*)/", 1)


def first_folder(path: Column | str) -> Column:
    """Text before the first '/', '' when there is none."""
    p = _col(path)
    return F.when(F.instr(p, "/") > 0, F.substring_index(p, "/", 1)).otherwise(F.lit(""))


def stem(name: Column | str) -> Column:
    """Base name without its last suffix: 'a.b.doc' -> 'a.b', '.doc' -> '.doc', 'x.' -> 'x'."""
    return F.regexp_replace(_col(name), STEM_PATTERN, "$1")


def join_dir(directory: Column | str, name: Column | str) -> Column:
    """directory + '/' + name, without the '/' when directory is ''."""
    d = _col(directory)
    return F.when(d == "", _col(name)).otherwise(F.concat(d, F.lit("/"), _col(name)))


def derived_name(path: Column | str, suffix: Column | str) -> Column:
    """Converted file written beside its source: same folder and stem, new suffix (e.g. '.pdf')."""
    p = _col(path)
    s = F.lit(suffix) if isinstance(suffix, str) and suffix.startswith(".") else _col(suffix)
    return join_dir(dir_name(p), F.concat(stem(base_name(p)), s))


def action_suffix(action: Column | str) -> Column:
    """Suffix of a conversion's output: '.pdf' for office, '.txt' for e-mail, null otherwise."""
    a = _col(action)
    return F.when(a == "libreoffice", F.lit(".pdf")).when(a == "email", F.lit(".txt"))


def mirrored_path(root: str, path: Column | str, name: Column | str) -> Column:
    """root + '/' + dir(path) + '/' + name, no doubled '/' when the dir is ''."""
    return F.concat(F.lit(root.rstrip("/") + "/"), join_dir(dir_name(path), _col(name)))


def is_hidden(path: Column | str) -> Column:
    """True when some segment of the path starts with '.' (lock files, caches)."""
    return _col(path).rlike(r"(^|/)\.")
