"""Labeling functions (voters) for the toxicity model, and extraction of the cues they match.

A *cue* is a binary text feature. ``idiot`` matches a whole lowercased word and ``idiot*`` matches
any word with that stem. ``idiot*+2`` requires such words to reach level 2 of
``FREQUENCY_THRESHOLDS`` in the text. ``/threat`` matches the regex pattern of that name.
"""

from __future__ import annotations

import collections
import functools
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, log, try_divide, zeroifnull

from windrow.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    to_list_array,
)
from windrow.llm.runtime import Columns, map_text_chunks
from windrow.llm.words import SPACE_BYTE, to_letter_code_points

STEM_LENGTHS = range(3, 9)
# (minimum term count, minimum fraction of the text's words) for each level, starting at 0.
FREQUENCY_THRESHOLDS = ((1, 0.0), (2, 0.0), (2, 0.003), (2, 0.01), (3, 0.02))

# Common abusive English terms, by category.
LEXICONS = {
    "insult": "buffoon clown cretin* dimwit* dumbass fool idiot* imbecile jerk loser* moron*",
    "contempt": "brainless disgusting dumb pathetic repulsive stupid useless vile worthless",
    "dehumanising": "filth garbage lowlife parasite scum* subhuman trash vermin",
    "profanity": "asshole* bastard* bitch* bullshit cunt* dickhead* fuck* motherfu* shit*",
    "sexual_slur": "skank* slut* whore*",
}
# RE2 patterns for abusive phrasing.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are)? (?:such |so )?(?:an? )?(?:idiot|moron|loser|stupid)",
    "dismissal": r"(?i)\b(?:shut up|get lost|go to hell|nobody likes you|screw you)\b",
    "threat": r"(?i)\b(?:(?:kill|hurt|strangle) you|kill yourself|hope you die|you should die)\b",
    "masked_swearing": r"(?i)\b(?:f[*#@]+c?k|sh[*#@!1]t|b[*#@!1]tch|id[1!][o0]t|a[*$]{2}hole)",
    "shouting": r"[A-Z]{3}[,!]* [A-Z]{3,}[,!]* [A-Z]{3,}!",
}
_HEURISTIC_PRECISION = 0.8
_WEAK_VOTER_PRECISIONS = {"shouting": 0.2}
_COVERING_PASSES = 2
# Minimum log-likelihood ratio of an induced cue. With so many terms, lower values occur by chance.
_EVIDENCE = 10.0


class LabelingFunction(NamedTuple):
    """Votes "toxic" on a text that matches any of its ``cues``, and abstains otherwise.

    ``precision`` is a prior estimate used to initialize the label model.
    """

    name: str
    cues: tuple[str, ...]
    precision: float


def build_heuristic_voters(
    lexicons: Mapping[str, str], patterns: Mapping[str, str]
) -> list[LabelingFunction]:
    """Build one voter for each lexicon of space-separated terms and one for each pattern."""
    cues = {name: tuple(terms.split()) for name, terms in lexicons.items()}
    cues |= {name: (f"/{name}",) for name in patterns}
    return [
        LabelingFunction(
            name, voter_cues, _WEAK_VOTER_PRECISIONS.get(name, _HEURISTIC_PRECISION)
        )
        for name, voter_cues in cues.items()
    ]


def find_cues(
    texts: DataFrame, cues: Sequence[str], patterns: Mapping[str, str]
) -> DataFrame:
    """Return each ``doc_id`` with the subset of ``cues`` found in its full ``text``."""
    finder = functools.partial(_find_cues_in_chunk, tuple(cues), dict(patterns))
    return map_text_chunks(texts, finder, "doc_id long, cues array<string>")


def select_top_cues(
    examples: DataFrame, clean_weight: float, most: int, support: int, precision: float
) -> list[str]:
    """Select up to ``most`` term cues with the highest gain on (``text``, ``toxic``) examples.

    Every word and stem is counted at every frequency level. A cue's gain is the number of toxic
    examples it matches in excess of what ``precision`` requires. Each clean example has weight
    ``clean_weight`` relative to a toxic one.
    """
    term_counts = map_text_chunks(
        examples, _count_terms, "term string, level long, toxic long, texts long"
    )
    toxic = col("toxic")
    total = col("texts")
    clean = col("texts") - col("toxic")
    gain = toxic - precision * (toxic + clean_weight * clean)
    base_rate = examples.agg(avg(toxic.cast("int"))).scalar()
    log_likelihood_ratio = sum(
        zeroifnull(count * log(try_divide(count, total * rate)))
        for count, rate in ((toxic, base_rate), (clean, 1 - base_rate))
    )
    top_cues = (
        term_counts.groupBy("term", "level")
        .agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"))
        .filter((toxic >= support) & (gain > 0) & (log_likelihood_ratio >= _EVIDENCE))
        .orderBy(desc(gain), "term", "level")
        .limit(most)
    )
    return [
        f"{term}+{level}" if level else term for term, level, _, _ in top_cues.collect()
    ]


def induce_voters(
    examples: Sequence[tuple[Sequence[str], bool]],
    clean_weight: float,
    most: int,
    support: int,
    precision: float,
) -> list[LabelingFunction]:
    """Induce voters by greedily selecting the cue with the highest gain on uncovered examples.

    When no cue has positive gain, coverage is reset and selection restarts among the unrelated
    terms, so that a text can receive multiple votes. ``examples`` holds a (cues, is_toxic) pair per
    text. The other parameters are as in :func:`select_top_cues`.
    """
    toxic_ids_by_cue: dict[str, set[int]] = collections.defaultdict(set)
    clean_counts: collections.Counter[str] = collections.Counter()
    for example_id, (cues, is_toxic) in enumerate(examples):
        for cue in cues:
            if is_toxic:
                toxic_ids_by_cue[cue].add(example_id)
            else:
                clean_counts[cue] += 1

    def compute_gain(cue: str) -> float:
        true_positives = len(toxic_ids_by_cue[cue] - covered_ids)
        weighted_matches = true_positives + clean_weight * clean_counts[cue]
        return (
            true_positives - precision * weighted_matches
            if true_positives >= support
            else 0.0
        )

    # Break ties in gain by lowest frequency level, then longest stem, as that is the safest cue.
    candidates = sorted(
        toxic_ids_by_cue, key=lambda c: (c.partition("+")[2], -len(_cue_stem(c)), c)
    )
    voters: list[LabelingFunction] = []
    covered_ids: set[int] = set()
    passes = 0
    while candidates and len(voters) < most and passes < _COVERING_PASSES:
        best_cue = max(candidates, key=compute_gain)
        if compute_gain(best_cue) <= 0:
            covered_ids.clear()
            passes += 1
            continue
        true_positives = len(toxic_ids_by_cue[best_cue])
        voters.append(
            LabelingFunction(
                best_cue,
                (best_cue,),
                true_positives
                / (true_positives + clean_weight * clean_counts[best_cue] + 1),
            )
        )
        covered_ids |= toxic_ids_by_cue[best_cue]
        candidates = [
            cue for cue in candidates if not _is_prefix_related(cue, best_cue)
        ]
    return voters


def _is_prefix_related(left: str, right: str) -> bool:
    """Return whether the stem of either cue is a prefix of the other's."""
    shorter, longer = sorted(map(_cue_stem, (left, right)))
    return longer.startswith(shorter)


def _cue_stem(cue: str) -> str:
    return cue.partition("+")[0].rstrip("*")


def _find_cues_in_chunk(
    cues: tuple[str, ...], patterns: dict[str, str], piece: pa.RecordBatch
) -> Columns:
    terms, cue_lookup = _build_cue_lookup(cues)
    rows, term_ids, levels = _TermCounts(piece["text"]).levels(terms)
    cue_ids = cue_lookup[term_ids, levels]
    hits = [(rows[cue_ids >= 0], cue_ids[cue_ids >= 0])]
    for name, pattern in patterns.items():
        if f"/{name}" in cues:
            matches = np.flatnonzero(pc.match_substring_regex(piece["text"], pattern))
            hits.append((matches, np.full(len(matches), cues.index(f"/{name}"))))
    rows, cue_ids = map(np.concatenate, zip(*hits))
    cue_names = pa.array(cues, pa.string()).take(cue_ids[np.lexsort((cue_ids, rows))])
    return piece["doc_id"], to_list_array(
        cue_names, lengths_to_offsets(np.bincount(rows, minlength=len(piece)))
    )


@functools.lru_cache(maxsize=1)
def _build_cue_lookup(cues: tuple[str, ...]) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct terms and a (term, level) lookup table of cue indices, -1 if absent."""
    term_ids: dict[str, int] = {}
    cue_lookup = np.full((len(cues), len(FREQUENCY_THRESHOLDS)), -1)
    for cue_id, cue in enumerate(cues):
        term, _, level = cue.partition("+")
        cue_lookup[term_ids.setdefault(term, len(term_ids)), int(level or 0)] = cue_id
    return pa.array(list(term_ids), pa.string()), cue_lookup


def _count_terms(piece: pa.RecordBatch) -> Columns:
    """Count the toxic and total texts in a chunk for each term and frequency level reached."""
    term_counts = _TermCounts(piece["text"])
    terms = term_counts.forms.drop_null().unique()
    rows, term_ids, levels = term_counts.levels(terms)
    bins = term_ids * len(FREQUENCY_THRESHOLDS) + levels
    text_counts = np.bincount(bins)
    toxic_counts = np.bincount(
        bins, weights=piece["toxic"].to_numpy(zero_copy_only=False)[rows]
    )
    nonempty_bins = np.flatnonzero(text_counts)
    term_ids, levels = np.divmod(nonempty_bins, len(FREQUENCY_THRESHOLDS))
    return (
        terms.take(term_ids),
        levels,
        toxic_counts[nonempty_bins].astype(np.int64),
        text_counts[nonempty_bins],
    )


class _TermCounts:
    """Term frequencies for a batch of texts. ``forms`` holds each distinct word and its stems."""

    def __init__(self, texts: pa.Array) -> None:
        code_points, offsets = to_letter_code_points(texts)
        self._lengths = (
            np.add.reduceat(code_points == SPACE_BYTE, offsets[:-1], dtype=np.int64) - 1
        )
        tokens = pc.split_pattern(
            pa.array([code_points.tobytes().decode("utf-32-le")]), " "
        ).flatten()
        dict_encoded = tokens.filter(pc.not_equal(tokens, "")).dictionary_encode()
        self._words = dict_encoded.indices.to_numpy()
        vocabulary = dict_encoded.dictionary
        word_lengths = pc.utf8_length(vocabulary)
        stems = [
            pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(vocabulary, 0, length),
                pc.if_else(
                    pc.greater_equal(word_lengths, length),
                    "*",
                    pa.scalar(None, pa.string()),
                ),
                "",
            )
            for length in STEM_LENGTHS
        ]
        self.forms = pa.concat_arrays([vocabulary, *stems])

    def levels(self, terms: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return text index, term index and level arrays, with one entry per level reached."""
        form_term_ids = (
            pc.index_in(self.forms, value_set=terms).fill_null(-1).to_numpy()
        )
        form_term_ids = form_term_ids.reshape(1 + len(STEM_LENGTHS), -1)
        positions = np.flatnonzero((form_term_ids >= 0).any(axis=0)[self._words])
        term_ids = form_term_ids[:, self._words[positions]]
        pair_keys = (segment_ids(self._lengths)[positions] * len(terms) + term_ids)[
            term_ids >= 0
        ]
        pair_keys, counts = np.unique(pair_keys, return_counts=True)
        rows, term_ids = np.divmod(pair_keys, max(len(terms), 1))
        word_counts = self._lengths[rows]
        num_levels = sum(
            (counts >= min_count) & (counts >= min_fraction * word_counts)
            for min_count, min_fraction in FREQUENCY_THRESHOLDS
        )
        return (
            np.repeat(rows, num_levels),
            np.repeat(term_ids, num_levels),
            concat_ranges(0, num_levels),
        )
