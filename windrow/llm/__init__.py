"""Operators that turn raw documents into training data for language models."""

from windrow.llm.bpe import BpeTokenizer
from windrow.llm.language_id import LanguageModel, LanguageOptions, fit_languages
from windrow.llm.mixing import Mix, Recipe, plan_mix
from windrow.llm.near_dedup import (
    NearDedupOptions,
    drop_near_duplicates,
    find_near_duplicates,
)
from windrow.llm.quality import QualityRules, drop_low_quality, judge_quality
from windrow.llm.search import SearchLayout, quantize, top_k_search
from windrow.llm.substring_dedup import SubstringOptions, find_repeats, remove_repeats
from windrow.llm.token_records import (
    read_index,
    read_token_records,
    write_token_records,
)
from windrow.llm.tokenizing import tokenizer_file
from windrow.llm.toxicity import ToxicityModel, ToxicityOptions, score_toxicity
from windrow.llm.url_filter import (
    Propagation,
    UrlRule,
    judge_urls,
    rule_table,
    score_hosts,
)

__all__ = [
    "BpeTokenizer",
    "LanguageModel",
    "LanguageOptions",
    "Mix",
    "NearDedupOptions",
    "Propagation",
    "QualityRules",
    "Recipe",
    "SearchLayout",
    "SubstringOptions",
    "ToxicityModel",
    "ToxicityOptions",
    "UrlRule",
    "drop_low_quality",
    "drop_near_duplicates",
    "find_near_duplicates",
    "find_repeats",
    "fit_languages",
    "judge_quality",
    "judge_urls",
    "plan_mix",
    "quantize",
    "read_index",
    "read_token_records",
    "remove_repeats",
    "rule_table",
    "score_hosts",
    "score_toxicity",
    "tokenizer_file",
    "top_k_search",
    "write_token_records",
]
