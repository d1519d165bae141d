"""Notice enrichment: delay category, extracted delay reason and summary.

These are deterministic lexical methods written as native Spark expressions
(regular expressions and higher-order array functions), so they run on the
executors next to the data and need no model service. A team that wants a
neural model can swap any of them for a ``predict_batch_udf`` column with the
same input and output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The fixed label list of the delay classifier, in tie-break order.
DELAY_LABELS = ["weather", "congestion", "inspection", "mechanical", "customs", "strike"]

# The question the reason extractor answers.
DELAY_QUESTION = "What is the reason for the port delay?"

# Causal cues that introduce the reason, matched as whole words, any case.
REASON_CUES = ["due to", "because of", "caused by"]

_NOT_LETTER_BEHIND = r"(?<!\p{L})"
_NOT_LETTER_AHEAD = r"(?!\p{L})"


def _strip(text: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def is_blank(text: Column) -> Column:
    """True for null, empty or white-space-only text."""
    return text.isNull() | (_strip(text) == "")


def label_hits(text: Column, label: str) -> Column:
    """Words of ``text`` (maximal letter runs, lower-cased) equal to ``label`` or ``label + 's'``."""
    pattern = _NOT_LETTER_BEHIND + label.lower() + "s?" + _NOT_LETTER_AHEAD
    return F.regexp_count(F.lower(text), F.lit(pattern))


def classify(text: Column, labels: list[str] | None = None) -> Column:
    """The label with the most word hits; ties go to the earlier label.

    Null when the text is null, empty or has no hit.
    """
    labels = list(labels or DELAY_LABELS)
    n = len(labels)
    candidates = [
        F.struct(
            label_hits(text, label).alias("hits"),
            F.lit(n - i).alias("priority"),
            F.lit(label).alias("label"),
        )
        for i, label in enumerate(labels)
    ]
    best = F.greatest(*candidates) if n > 1 else candidates[0]
    return F.when(text.isNotNull() & (best["hits"] > 0), best["label"])


def extract_reason(text: Column, cues: list[str] | None = None) -> Column:
    """Span after the first causal cue, up to the end of its clause.

    The clause ends at ``,`` ``;`` a line break, or ``.`` ``!`` ``?`` followed by
    white space or the end of the text. Surrounding white space is removed; no
    cue or an empty span gives null.
    """
    cues = cues or REASON_CUES
    alternatives = "|".join(cues)
    pattern = (
        r"(?isU)\b(?:" + alternatives + r")\b(.*?)(?:[,;\r\n]|[.!?](?=\s|\z)|\z)"
    )
    span = _strip(F.regexp_extract(text, pattern, 1))
    return F.when(text.isNotNull() & (span != ""), span)


# Words that mark the sentences worth keeping in a summary: delay causes,
# operational disruptions and the six delay categories.
SUMMARY_SIGNAL_RE = (
    r"(?iU)\b(?:due to|because of|caused by|delay\w*|suspend\w*|clos\w*|congest\w*|"
    r"weather|storm\w*|wind\w*|fog|swell\w*|inspect\w*|mechanical|breakdown\w*|"
    r"failure\w*|customs|strike\w*|waiting|queue\w*|berth\w*|restrict\w*)\b"
)

SUMMARY_SENTENCES = 2
# A sentence with more characters is taken clause by clause.
LONG_SENTENCE = 400
SENTENCE_END_RE = r"(?<=[.!?])\s+|(?<=[。！？])|[\r\n]+"
CLAUSE_END_RE = r"(?<=[,;:])\s+|(?<=[，；：、])"


def _once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def summarize(text: Column, n: int = SUMMARY_SENTENCES, long: int = LONG_SENTENCE) -> Column:
    """Extractive summary: the ``n`` most informative distinct sentences in text order.

    Sentences are scored by how many disruption words they hold; ties keep
    the earlier sentence, and a text without such words keeps its lead.
    Repeated sentences count once. Sentences of more than ``long`` characters
    are taken by whole clauses. A text of more than ``long`` characters always
    loses at least one sentence or clause; one without any break is cut after
    a word. Null for null, empty or white-space-only text.
    """
    sentences = F.transform(F.split(text, SENTENCE_END_RE), lambda s: _strip(s))
    clauses = F.flatten(
        F.transform(
            sentences,
            lambda s: F.when(F.length(s) <= long, F.array(s)).otherwise(
                F.transform(F.split(s, CLAUSE_END_RE), lambda c: _strip(c))
            ),
        )
    )
    parts = F.array_distinct(F.filter(clauses, lambda s: s != ""))

    def best(parts: Column) -> Column:
        scored = F.transform(
            parts,
            lambda s, i: F.struct(
                (-F.regexp_count(s, F.lit(SUMMARY_SIGNAL_RE))).alias("neg_score"),
                i.alias("pos"),
                s.alias("part"),
            ),
        )
        fewer = F.greatest(F.lit(1), F.least(F.lit(n), F.size(parts) - 1))
        chosen = F.slice(F.array_sort(scored), 1, F.when(F.length(text) > long, fewer).otherwise(n))
        in_order = F.array_sort(F.transform(chosen, lambda x: F.struct(x["pos"].alias("pos"), x["part"].alias("part"))))
        joined = F.array_join(F.transform(in_order, lambda x: x["part"]), " ")
        start = F.substring(joined, 1, long)
        at_word = F.regexp_replace(start, r"(?U)\s+\S*$", "")
        unbroken = (F.size(parts) == 1) & (F.length(joined) > long)
        return F.when(unbroken, F.concat(F.when(at_word != "", at_word).otherwise(start), F.lit(" …"))).otherwise(joined)

    return F.when(~is_blank(text), _once(parts, best))
