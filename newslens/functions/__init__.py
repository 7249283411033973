"""Column expressions shared by the operators; all run inside whole-stage codegen."""

from newslens.functions.columns import (
    article_id,
    day_bucket,
    decode_entities_json,
    decode_topics_json,
    encode_json,
    format_day,
    keyword_pattern,
    momentum,
    parse_published,
    round2,
    text_prefix,
    utc_midnight,
    week_start,
    whole_word_pattern,
    word_count,
)
