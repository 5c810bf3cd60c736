"""Plain-Python versions of the scoring rules, one code point at a time, for comparison."""

from __future__ import annotations

import unicodedata

import pandas as pd


def is_kept(ch: str) -> bool:
    cat = unicodedata.category(ch)
    return cat.startswith("L") or cat == "Nd"


def simple_lower(ch: str) -> str:
    low = ch.lower()
    if len(low) == 1:
        return low
    return {"İ": "i"}.get(ch, ch)


def decode(text: str, emoji: dict) -> str:
    out = ""
    for ch in text:
        if ch in emoji:
            if out and not out.endswith(" "):
                out += " "
            out += " ".join(emoji[ch])
        elif is_kept(ch):
            out += simple_lower(ch)
        elif out and not out.endswith(" "):
            out += " "
    return out


def feeling(text: str, lexicon: dict, emoji: dict) -> dict:
    decoded = decode(text, emoji)
    found = [ch for ch in text if ch in emoji]
    counts: dict = {}
    for ch in found:
        counts[ch] = counts.get(ch, 0) + 1
    top = min(counts.items(), key=lambda kv: (-kv[1], ord(kv[0]))) if counts else ("", 0)
    return {
        "level": sum(lexicon.get(t, 0) for t in decoded.split(" ")),
        "char_count": sum(1 for ch in text if ch in emoji or is_kept(ch)),
        "emoji_count": len(found),
        "unique_emoji_count": len(counts),
        "most_used_emoji": top[0],
        "most_used_emoji_count": top[1],
        "text": decoded,
    }


def escape_score(text: str) -> int:
    pos = text.find("\\ud")
    if pos < 0 or len(text) < pos + 5:
        return 50

    def value(ch: str) -> int:
        return unicodedata.decimal(ch) if unicodedata.category(ch) == "Nd" else 1

    return 10 * value(text[pos + 3]) + value(text[pos + 4])


def dictionaries(data_dir: str, lang: str = "en") -> tuple[dict, dict]:
    """(lexicon, emoji) of one language read with pandas, the greatest seq winning."""
    words = pd.read_parquet(f"{data_dir}/lexicon_words.parquet")
    words = words[words["lang"] == lang].sort_values("seq")
    lexicon = {w: int(v) for w, v in zip(words["word"], words["value"])}
    notes = pd.read_parquet(f"{data_dir}/emoji_notes.parquet")
    notes = notes[(notes["lang"] == lang) & notes["tts"].isna()].sort_values("seq")
    emoji = {cp[0]: kw.split(" | ") for cp, kw in zip(notes["cp"], notes["keywords"])}
    return lexicon, emoji
