"""Detect licence notices using a positional inverted index of their rarest words.

Each template is indexed by its words with the highest inverse document frequency (IDF) across
templates. When a text contains one of these anchor words, each of its postings votes for a template
start position. Where two votes agree, the template is aligned with the text and its key phrases are
verified.

The index is a literal in the query plan and every step is a row-level SQL function, so there is no
shuffle, no join and no Python on the executors.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter, defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    col,
    concat,
    contains,
    create_map,
    expr,
    flatten,
    forall,
    get,
    greatest,
    lit,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from driftmill.llm.licence_templates import TEMPLATES, Template
from driftmill.llm.texts import sanitize_text

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Score for a licence that is only mentioned by name, without notice text.
MENTION_SCORE = 0.5

# Each vote is packed into one integer, so sorting groups votes by template and start position.
_TEMPLATE_STEP, _FIRST_PLACE = 1 << 40, 1 << 32
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def _words(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.translate(_LOWER_CASE))


class _TemplateIndex:
    """Templates and the posting lists of their rarest words, stored as literal columns."""

    def __init__(self, templates: Sequence[Template], anchors: int) -> None:
        template_words = [_words(template.text) for template in templates]
        doc_freq = Counter(word for words in template_words for word in set(words))
        postings, entries = defaultdict(list), []
        for template_id, (template, words) in enumerate(zip(templates, template_words)):
            is_base = not template.key_phrases
            if len(words) < (1 if is_base else 2):
                raise ValueError(f"the template for {template.label} has too few words")
            idf = [math.log(1 + len(templates) / doc_freq[word]) for word in words]
            ranked_positions = sorted(
                range(len(words)), key=lambda pos: (-idf[pos], -len(words[pos]))
            )
            for pos in ranked_positions[: 1 if is_base else anchors]:
                postings[words[pos]].append(
                    template_id * _TEMPLATE_STEP + _FIRST_PLACE - pos
                )
            phrases = [
                f" {' '.join(_words(phrase))} " for phrase in template.key_phrases
            ]
            entries.append(
                struct(
                    lit(template.label).alias("label"),
                    lit(is_base).alias("is_base"),
                    split(lit(" ".join(words)), " ").alias("words"),
                    expr(f"array({', '.join(f'{x / sum(idf)}D' for x in idf)})").alias(
                        "weights"
                    ),
                    lit(phrases).cast("array<string>").alias("phrases"),
                )
            )
        self.anchors = list(postings)
        self.postings = create_map(
            *(lit(x) for entry in postings.items() for x in entry)
        )
        self._entries = array(*entries)

    def template(self, vote: Column) -> Column:
        """Look up the template encoded in a vote."""
        return self._entries[(vote / _TEMPLATE_STEP).cast("int")]

    def votes(self, words: Column) -> Column:
        """Return the sorted votes from all anchor words in a text."""
        votes_per_word = transform(
            words,
            lambda word, pos: when(
                word.isin(self.anchors),
                transform(self.postings[word], lambda vote: vote + pos),
            ),
        )
        return sort_array(flatten(array_compact(votes_per_word)))


def _decode_vote_start(vote: Column) -> Column:
    return (vote % _TEMPLATE_STEP - _FIRST_PLACE).cast("int")


def _filter_confirmed_votes(votes: Column, index: _TemplateIndex, slack: int) -> Column:
    """Keep distinct votes whose next vote is within ``slack``.

    Base phrases have a single posting, so their votes need no confirmation.
    """
    confirmed = F.filter(
        votes,
        lambda vote, i: index.template(vote)["is_base"]
        | (get(votes, i + 1) - vote <= slack),
    )
    return array_distinct(confirmed)


def _verify_match(
    vote: Column, words: Column, index: _TemplateIndex, slack: int, min_score: float
) -> Column:
    """Return the match struct for a vote, with a null score if verification fails."""
    template = index.template(vote)
    start = _decode_vote_start(vote)
    size = F.size(template["words"])

    def slice_with_slack(pos: Column, length: Column | int) -> Column:
        begin = greatest(pos - slack, lit(0))
        return F.slice(words, begin + 1, greatest(pos + length + slack - begin, lit(0)))

    matched_weights = transform(
        template["words"],
        lambda word, pos: array_contains(slice_with_slack(start + pos, 1), word).cast(
            "int"
        )
        * template["weights"][pos],
    )
    coverage = aggregate(
        matched_weights,
        lit(0.0),
        lambda acc, x: acc + x,
        lambda x: when(x >= min_score, F.round(x, 6)),
    )
    passage = concat(lit(" "), array_join(slice_with_slack(start, size), " "), lit(" "))
    has_phrases = forall(template["phrases"], lambda phrase: contains(passage, phrase))
    is_exact_match = when(
        start >= 0, F.slice(words, start + 1, size) == template["words"]
    )
    score = when(template["is_base"], when(is_exact_match, MENTION_SCORE))
    return struct(
        template["label"].alias("label"),
        template["is_base"].alias("is_base"),
        greatest(start, lit(0)).cast("long").alias("start"),
        score.when(has_phrases, coverage).alias("score"),
    )


def find_licences(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    anchors: int = 4,
    slack: int = 3,
    min_score: float = 0.7,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and all ``matches`` (label, is_base, start, score) per row.

    Words are runs of digits, ASCII letters (case-insensitive) and non-ASCII characters; ``start``
    is a zero-based word offset. Each notice is indexed by its ``anchors`` rarest words. Its score
    is the fraction of its IDF weight found within ``slack`` words of the expected position, and
    must be at least ``min_score``. Each occurrence of a base phrase is one match. A null or empty
    text has no words and no matches. Duplicate rows each get their own result.
    """
    index = _TemplateIndex(templates, anchors)
    lowercased = translate(
        sanitize_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    words = col("words")
    candidates = transform(
        _filter_confirmed_votes(col("votes"), index, slack),
        lambda vote: _verify_match(vote, words, index, slack, min_score),
    )
    return (
        docs.select(
            "doc_id",
            regexp_extract_all(lowercased, lit(WORD_PATTERN), 0).alias("words"),
        )
        .withColumn("votes", index.votes(words))
        .select(
            "doc_id",
            F.size(words).cast("long").alias("n_words"),
            F.filter(candidates, lambda match: match["score"].isNotNull()).alias(
                "matches"
            ),
        )
    )
