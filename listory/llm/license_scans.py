"""Recognition of whole licence texts by the digest of a canonical form.

The canonical form ignores what does not change a licence: case, punctuation
and spacing, copyright notices, and spellings that mean the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Parts of words that licence texts spell in two ways, and the way kept; inflected forms share them.
SAME_SPELLING = {
    "licenc": "licens",
    "sub licens": "sublicens",
    "non commercial": "noncommercial",
    "practis": "practic",
    "favour": "favor",
    "honour": "honor",
    "labour": "labor",
    "behaviour": "behavior",
    "endeavour": "endeavor",
    "acknowledgement": "acknowledgment",
    "judgement": "judgment",
    "fulfill": "fulfil",
    "willful": "wilful",
    "cancell": "cancel",
    "labell": "label",
    "modell": "model",
    "signall": "signal",
    "catalogued": "cataloged",
    "cataloguing": "cataloging",
    "catalogue": "catalog",
    "analogue": "analog",
    "programme": "program",
    "artefact": "artifact",
    "centred": "centered",
    "centre": "center",
    "offence": "offense",
    "defence": "defense",
    "copyright owner": "copyright holder",
    "per cent": "percent",
    "whilst": "while",
    "https ": "http ",
}
#: The s of -ise and -yse in all forms: authorised, organisations, analysing.
S_FOR_Z = r"(?<=[iy])s(?=ation|(?:e[drs]?|ers|ing|able) )"
#: Words behind "copyright" where a line of the terms happens to start with it.
_TERMS = (r"notices?|holders?|owners?|ownership|licen[cs]\w*|statements?|laws?|lines?|disclaimers?|permissions?|interests?|treat(?:y|ies)|"
          r"doctrines?|rights?|protection|infringements?|claims?|and|or|of|on|in|to|for|if|is|are|as|also|under|with|resulting|"
          r"the (?:software|library|program|work)")
#: First words of terms that follow a notice on its own line.
_BEGIN = (r"permission|permitted|redistribution|licensed|licenced|released under|distributed under|you may|everyone is|anyone is|subject to|"
          r"use of|the above copyright|this (?:software|program|library|file|work|document|licen[cs]e|package|product|code|source)")
#: A full stop after one of these doesn't end a sentence.
_SHORT = r"\b(?:\p{L}|inc|ltd|llc|corp|co|jr|sr|dr|mr|ms|mrs|st|al|gmbh|bros)"
_START = r"(?m)^[^\p{L}\p{N}\n]*"
#: A notice ends with its line, with its sentence, or where the terms begin.
_REST = (r"[^\n]*?(?:$|(?=\b(?:" + _BEGIN + r")\b)|(?<!" + _SHORT + r")[.;](?=\s))(?:[^\p{L}\p{N}\n]*all rights reserved\b[.;]?)?")
#: Notices that name who holds the copyright, with a year, a place to fill in, or neither.
NOTICE = (_START + r"(?:(?:©|copyright\b(?![^\p{L}\p{N}\n<\[{]*(?:$|(?:" + _TERMS + r")\b)))" + _REST
          + r"|\(c\)(?=[^\n]*(?:\d{4}|[<\[{]|copyright))" + _REST + r"|all rights reserved\b[.;]?)")
#: A notice "(c) name", which only counts before any "(b)": behind that it is an item of a list.
MARKED_NOTICE = _START + r"\(c\)" + _REST


def canonical_text(text: Column) -> Column:
    """Lower-case words in common spelling, joined by single spaces, without copyright notices."""
    plain = F.regexp_replace(F.lower(text), NOTICE, " ")
    head = F.substring_index(plain, "(b)", 1)
    rest = F.substring(plain, F.length(head) + 1, F.length(plain))
    plain = F.when(F.contains(head, F.lit("(c)")), F.concat(F.regexp_replace(head, MARKED_NOTICE, " "), rest)).otherwise(plain)
    plain = F.concat(F.lit(" "), F.regexp_replace(plain, r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    for spelling, kept in SAME_SPELLING.items():
        plain = F.replace(plain, F.lit(spelling), F.lit(kept))
    return F.trim(F.replace(F.regexp_replace(plain, S_FOR_Z, "z"), F.lit("  "), F.lit(" ")))


def scan_licenses(docs: DataFrame, licenses: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Name the known licence that each whole text is.

    ``licenses`` has ``license`` and ``text``; of names with the same canonical
    text the first in order counts.  Returns one row per row of ``docs``: the
    id, ``digest`` of the canonical text and ``license``, null where it is none
    of the known ones.  Null and empty texts, and texts without letters or
    digits, are no licence.  Other columns are ignored.
    """
    digest = lambda text: F.when(canonical_text(text) != "", F.sha2(canonical_text(text), 256))
    known = (licenses.select("license", digest(F.col("text")).alias("known")).filter("known is not null")
             .groupBy("known").agg(F.min("license").alias("license")))
    rows = docs.select(F.col(id_col).alias("id"), digest(F.col(text_col)).alias("digest"))
    return (rows.join(known, F.col("digest") == F.col("known"), "left")
            .select(F.col("id").alias(id_col), "digest", "license"))
