"""Text expressions: prompt rendering, blank checks and normalisation for duplicates.

All of these run in the JVM. Unicode composition uses ICU, which ships with Spark,
through ``reflect``; there is no Python on the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The summarisation prompt: a Korean instruction with its English gloss, then the
# utterance in the single slot, then the summary cue. Lines keep their trailing spaces.
PROMPT_HEAD = "주어진 문장을 천천히 읽고, 요약해주세요. \n(Read the given Content, and Summarize it. )\n\n문장 (Content): "
PROMPT_TAIL = " \n요약 (Summary): "


# White space as Python's str.split() and str.strip() understand it.
WHITESPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x85\\xA0\\u1680\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000]"
)


def render_prompt(text: Column) -> Column:
    """The text goes in unescaped; braces, percent signs and quotes are kept as they are."""
    return F.concat(F.lit(PROMPT_HEAD), text, F.lit(PROMPT_TAIL))


def is_blank(text: Column) -> Column:
    """Empty or only white space; null stays null."""
    return text.rlike(f"^{WHITESPACE_CLASS}*$")


def nfc(text: Column) -> Column:
    """Unicode canonical composition (NFC), computed in the JVM with ICU; null stays null."""
    composed = F.call_function("reflect", F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(False))
    return F.when(text.isNotNull(), composed)


def normalise_for_duplicates(text: Column) -> Column:
    """NFC, lower case, white-space runs to one space, edges trimmed."""
    collapsed = F.regexp_replace(F.lower(nfc(text)), f"{WHITESPACE_CLASS}+", " ")
    return F.regexp_replace(collapsed, "^ | $", "")
