"""Column functions for parsing file paths. Paths are never trimmed, case-folded or normalised."""

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Image file extensions, matched case-insensitively.
IMAGE_EXTENSIONS = ("jpg", "jpeg", "png", "webp", "bmp", "tiff")


def label_from_path(path: Column | str) -> Column:
    """Return the parent directory name as the class label, or null if there is no parent."""
    return F.try_element_at(F.split(path, "/"), F.lit(-2))


def parent_folder(path: Column | str) -> Column:
    """Return the path before the last slash, or null if there is no slash."""
    length = F.length(path) - F.length(F.substring_index(path, "/", -1)) - 1
    return F.when(length >= 0, F.left(path, length))


def file_extension(path: Column | str) -> Column:
    """Return the last extension with ASCII letters lowercased, or an empty string if none."""
    extension = F.regexp_extract(path, r"\.([^./]*)\z", 1)
    return F.translate(extension, string.ascii_uppercase, string.ascii_lowercase)


def is_hidden(path: Column | str) -> Column:
    """Check whether any path component starts with ``_`` or a dot."""
    return F.regexp_like(path, F.lit(r"(\A|/)[_.]"))


def name_matches(path: Column | str, glob: str) -> Column:
    """Match the file name against a glob using ``*``, ``?``, ``[a-z]``, ``[!a]`` and ``{a,b}``."""
    pattern, brace_depth = "", 0
    for token in re.findall(r"\\.|\[[^]]+]|.", glob, re.S):
        brace_depth += (token == "{") - (token == "}")
        glob_to_regex = {
            "*": ".*",
            "?": ".",
            "{": "(?:",
            "}": ")",
            ",": "|" if brace_depth else ",",
        }
        if token[0] == "[" and len(token) > 1:
            pattern += re.sub(r"^\[!", "[^", token)
        else:
            pattern += glob_to_regex.get(token, re.escape(token[-1]))
    if brace_depth:
        raise ValueError(f"The braces in {glob!r} do not match")
    return F.substring_index(path, "/", -1).rlike(rf"(?s)\A{pattern}\z")
