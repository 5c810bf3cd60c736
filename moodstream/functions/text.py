"""Mood scoring of post text as Spark column expressions.

Decoding walks a text's code points.  A code point found in the emoji dictionary adds a
space (unless the output is empty or already ends in one) and then its keywords joined by
spaces, unchanged.  A letter (``\\p{L}``) or decimal digit (``\\p{Nd}``) adds its simple
lower case.  Anything else adds a space unless the output is empty or ends in one.  No
space follows an emoji, so a word glued after an emoji fuses with its last keyword.

The same result is built with a few regular-expression passes and one array lambda,
all inside the JVM:

1. every run of code points that are neither letters, digits nor dictionary emoji
   becomes one space;
2. a space is put before every emoji that does not already follow one, and the leading
   space is trimmed;
3. the text is split on spaces; each piece holds at most one emoji, at its front, which
   is swapped for its keywords while the rest of the piece is lower-cased.

Dictionaries are small and collected once, so lookups compile into the plan: the set of
emoji becomes a regex character class, and the lexicon becomes one hashed ``IN`` set per
distinct weight.  The level is then a sum over the decoded tokens without any join or
shuffle.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

_LETTER_OR_DIGIT = r"\p{L}\p{Nd}"


def _cp_class(chars) -> str:
    return "".join(f"\\x{{{ord(c):X}}}" for c in sorted(chars))


def simple_lower(s: Column) -> Column:
    """Lower case with one code point per letter: İ gives i and Σ always gives σ."""
    return F.lower(F.translate(s, "İΣ", "iσ"))


@dataclass(frozen=True)
class Dictionaries:
    """Word weights and emoji keywords of one language."""

    lexicon: dict = field(default_factory=dict)  # word -> weight
    emoji: dict = field(default_factory=dict)  # single code point -> list of keywords

    def __post_init__(self):
        for key in self.emoji:
            if len(key) != 1:
                raise ValueError(f"emoji keys must be single code points, got {key!r}")

    # -- building blocks -------------------------------------------------------------
    def _emoji_class(self) -> str | None:
        return _cp_class(self.emoji) if self.emoji else None

    def keep_class(self) -> str:
        """Regex class of the code points that carry meaning."""
        emo = self._emoji_class() or ""
        return f"[{_LETTER_OR_DIGIT}{emo}]"

    def emoji_list(self, text: Column) -> Column:
        """Array of the dictionary emoji of ``text``, in order, repeats kept."""
        emo = self._emoji_class()
        if emo is None:
            return F.array().cast("array<string>")
        return F.regexp_extract_all(text, F.lit(f"([{emo}])"), 1)

    def spaced(self, text: Column) -> Column:
        """Steps 1 and 2 of the decoding: separators collapsed, one space before each emoji."""
        emo = self._emoji_class()
        s = F.regexp_replace(text, f"[^{_LETTER_OR_DIGIT}{emo or ''}]+", " ")
        if emo is not None:
            s = F.regexp_replace(s, f"(?<=[^ ])(?=[{emo}])", " ")
        return F.ltrim(s)

    def decode(self, text: Column) -> Column:
        """The decoded text: lower-case words and emoji keywords separated by single spaces."""
        spaced = self.spaced(text)
        if not self.emoji:
            return simple_lower(spaced)
        keys = sorted(self.emoji)
        keywords = F.create_map(*[x for k in keys for x in (F.lit(k), F.lit(" ".join(self.emoji[k])))])

        def piece(t: Column) -> Column:
            head = F.substring(t, 1, 1)
            return F.when(
                head.isin(*keys),
                F.concat(F.element_at(keywords, head), simple_lower(F.substring(t, 2, 1 << 30))),
            ).otherwise(simple_lower(t))

        return F.array_join(F.transform(F.split(spaced, " "), piece), " ")

    def token_weight(self, t: Column) -> Column:
        """Lexicon weight of one token, 0 when unknown."""
        by_weight = defaultdict(list)
        for word, weight in self.lexicon.items():
            if weight != 0:
                by_weight[int(weight)].append(word)
        expr = None
        for weight in sorted(by_weight):
            words = sorted(by_weight[weight])
            cond = t.isin(*words)
            expr = F.when(cond, F.lit(weight)) if expr is None else expr.when(cond, F.lit(weight))
        zero = F.lit(0).cast("bigint")
        return zero if expr is None else expr.otherwise(0).cast("bigint")

    def in_lexicon(self, t: Column) -> Column:
        words = sorted(self.lexicon)
        return t.isin(*words) if words else F.lit(False)

    def level(self, decoded: Column) -> Column:
        """Sum of lexicon weights over the space-separated tokens of decoded text."""
        return F.aggregate(F.split(decoded, " "), F.lit(0).cast("bigint"), lambda acc, t: acc + self.token_weight(t))

    def char_count(self, text: Column) -> Column:
        """Letters, digits and dictionary emoji of the original text."""
        return F.length(F.regexp_replace(text, f"[^{self.keep_class()[1:-1]}]", "")).cast("bigint")

    def feeling(self, text: Column, decoded: Column | None = None, emo: Column | None = None) -> Column:
        """The 8-field mood score of ``text``.

        ``decoded`` and ``emo`` are its decoded text and emoji list where columns hold them already.
        """
        decoded = self.decode(text) if decoded is None else decoded
        emo = self.emoji_list(text) if emo is None else emo
        top = most_used(emo)
        return F.struct(
            self.level(decoded).alias("level"),
            self.char_count(text).alias("char_count"),
            F.size(emo).cast("bigint").alias("emoji_count"),
            F.size(F.array_distinct(emo)).cast("bigint").alias("unique_emoji_count"),
            F.coalesce(top["emoji"], F.lit("")).alias("most_used_emoji"),
            F.coalesce(-top["neg_count"], F.lit(0)).cast("bigint").alias("most_used_emoji_count"),
            decoded.alias("text"),
            F.lit("").alias("error"),
        )


def emoji_counts(emo: Column) -> Column:
    """array<struct<emoji, n>> of each distinct emoji of ``emo`` with its number of occurrences."""
    return F.transform(
        F.array_distinct(emo),
        lambda e: F.struct(e.alias("emoji"), F.size(F.filter(emo, lambda x: x == e)).cast("bigint").alias("n")),
    )


def most_used(emo: Column) -> Column:
    """struct(neg_count, emoji) of the commonest emoji, ties to the lowest code point; NULL if none."""
    return F.array_min(
        F.transform(emoji_counts(emo), lambda c: F.struct((-c["n"]).alias("neg_count"), c["emoji"].alias("emoji")))
    )


def normalize(text: Column) -> Column:
    """Lower-case letters and digits separated by single spaces; no emoji decoding."""
    return Dictionaries().decode(text)


# Decimal digits of every script, with their values, derived from the Unicode database.
_ND_DIGITS = "".join(chr(c) for c in range(0x110000) if unicodedata.category(chr(c)) == "Nd")
_ND_VALUES = "".join(str(unicodedata.decimal(c)) for c in _ND_DIGITS)


def _digit_value_or_one(ch: Column) -> Column:
    return F.when(ch.rlike(r"^\p{Nd}$"), F.translate(ch, _ND_DIGITS, _ND_VALUES).try_cast("int")).otherwise(1)


def escape_score(text: Column) -> Column:
    """Older score: after the first backslash-u-d, 10·a + b of the next two characters.

    A non-digit counts as 1.  Without such a sequence, or with fewer than two characters
    after it, the score is 50.
    """
    pos = F.instr(text, "\\ud")
    a = F.substring(text, pos + 3, 1)
    b = F.substring(text, pos + 4, 1)
    has = (pos > 0) & (F.length(text) >= pos + 4)
    return F.when(has, _digit_value_or_one(a) * 10 + _digit_value_or_one(b)).otherwise(50).cast("int")
