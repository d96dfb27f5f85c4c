from __future__ import annotations

import os
import re
from itertools import accumulate, combinations, pairwise

import pyarrow.parquet as pq

from keyturn.llm.queries import texts_without_repeats
from keyturn.llm.sentence_spans import SpanRule, remove_repeated_spans
from tests.llm.support import Writer, documents, collect_ordered


def brute_force_span_dedup(corpus: list[list[str]], rule: SpanRule) -> list[str]:
    """Remove every duplicate sentence span that meets the rule's thresholds, with no upper limit on span length."""
    seen, texts = set(), []
    for sentences in corpus:
        removed = set()
        for start, end in combinations(range(len(sentences) + 1), 2):
            span = tuple(sentences[start:end])
            n_words = len(" ".join(span).split())
            if (
                len(span) >= rule.sentences and n_words >= rule.min_words
            ) or n_words >= rule.long_words:
                removed.update(range(start, end) if span in seen else ())
                seen.add(span)
        texts.append(
            " ".join(
                sentence for idx, sentence in enumerate(sentences) if idx not in removed
            )
        )
    return texts


def test_span_dedup_matches_brute_force(spark):
    generator = Writer(1)
    rule = SpanRule(sentences=3, min_words=8, long_words=14)
    sentence_pool = [generator.sentence(count) for count in (1, 1, 2, 3, 3, 5, 8, 15)]
    corpus = [
        generator.random.choices(sentence_pool, k=generator.random.randint(0, 9))
        for _ in range(120)
    ]
    cleaned_df = remove_repeated_spans(
        documents(spark, map(" ".join, corpus)).repartition(3), rule
    )
    assert collect_ordered(cleaned_df, "text") == brute_force_span_dedup(corpus, rule)


def reference_remaining_words(texts: list[str]) -> list[list[bytes]]:
    """Return the words left in each text after applying the default rule in plain Python.

    Compares word tuples for spans of up to 20 sentences and for single sentences with their context.
    """
    seen, remaining = set(), []
    for text in texts:
        sentences = [[]]
        for line in text.encode().split(b"\n"):
            for word in line.split():
                sentences[-1].append(word)
                sentences += [[]] if re.search(rb"[.!?][\"')\]]?\Z", word) else []
            sentences.append([])
        sentences = [tuple(sentence) for sentence in sentences if sentence]
        words = sum(sentences, ())
        offsets = [0, *accumulate(map(len, sentences))]
        spans = []
        for first, (start, stop) in enumerate(pairwise(offsets)):
            n_context = max(51 - (stop - start), 0) // 2
            for side, context in (
                ("before", words[max(start - n_context, 0) : start]),
                ("after", words[stop:][:n_context]),
            ):
                spans += (
                    [([first], (side, context, sentences[first]))]
                    if len(context) == n_context
                    else []
                )
            for end in range(first + 1, min(first + 20, len(sentences)) + 1):
                if offsets[end] - start >= (20 if end - first >= 3 else 40):
                    spans.append((range(first, end), tuple(sentences[first:end])))
        removed = set()
        for indices, span in spans:
            removed.update(indices if span in seen else ())
            seen.add(span)
        remaining.append(
            [
                word
                for idx, sentence in enumerate(sentences)
                if idx not in removed
                for word in sentence
            ]
        )
    return remaining


def test_query_matches_word_tuple_reference(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    texts = (
        pq.read_table(f"{data_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    cleaned_texts = collect_ordered(texts_without_repeats(spark, data_dir), "text")
    assert [
        text.encode().split() for text in cleaned_texts
    ] == reference_remaining_words(texts)


def test_keeps_unique_sentences_of_any_length(spark):
    generator = Writer(6)
    lengths = (
        [[count] for count in range(1, 201)]
        + [[count] * 3 for count in range(1, 60)]
        + [range(1, 201)]
    )
    texts = [" ".join(map(generator.sentence, counts)) for counts in lengths]
    assert (
        collect_ordered(remove_repeated_spans(documents(spark, texts)), "text") == texts
    )


def test_keeps_first_occurrence_and_preserves_surrounding_line_breaks(spark):
    passage = Writer(2).paragraph(4)
    cases = {
        f"Start here. {passage}": f"Start here. {passage}",
        f"One line\n  {passage}\nAnother line": "One line\nAnother line",
        f"Before it. {passage}\nNext line": "Before it.\nNext line",
        f"Head\n{passage} After it!": "Head\nAfter it!",
        f'He said "stop." {passage.replace(" ", "  ")} Fin.': 'He said "stop." Fin.',
        f"Top\n{passage}": "Top",
        passage: "",
        passage.upper(): passage.upper(),
    }
    cleaned_df = remove_repeated_spans(documents(spark, cases))
    assert collect_ordered(cleaned_df, "text") == list(cases.values())
    assert collect_ordered(cleaned_df, "n_removed") == [0, 4, 4, 4, 4, 4, 4, 0]


def test_removes_only_complete_sentences_when_duplicate_starts_and_ends_mid_sentence(
    spark,
):
    generator, texts, expected = Writer(5), [], []
    for counts in [(1,), (12,), (39,), (15, 16), (4, 5, 6)]:
        for n_before in range(1, 50 - sum(counts)):
            prefix, suffix = " ".join(generator.words(n_before)), " ".join(
                generator.words(50 - sum(counts) - n_before)
            )
            full_sentences = " ".join(map(generator.sentence, counts))
            first_tag, second_tag = (f"{tag}{len(texts)}" for tag in "AB")
            texts += [
                f"{tag} {prefix}. {full_sentences} {suffix} {tag}."
                for tag in (first_tag, second_tag)
            ]
            expected += [texts[-2], f"{second_tag} {prefix}. {suffix} {second_tag}."]
    assert (
        collect_ordered(
            remove_repeated_spans(documents(spark, texts).repartition(3)), "text"
        )
        == expected
    )


def test_keeps_short_duplicates_and_removes_long_duplicate_sentence(spark):
    long_sentence = Writer(3).sentence(60)
    cleaned_df = remove_repeated_spans(
        documents(
            spark, [f"Yes. No. Maybe. {tag} {long_sentence}" for tag in ("A.", "B.")]
        )
    )
    assert collect_ordered(cleaned_df, "text")[1] == "Yes. No. Maybe. B."


def test_rows_with_same_or_null_doc_id_are_not_deduplicated_against_each_other(spark):
    passage = Writer(4).paragraph(4)
    rows = [
        (1, passage),
        (1, passage),
        (None, passage),
        (2, passage),
        (2, "Other text."),
        (None, None),
    ]
    cleaned_df = remove_repeated_spans(
        spark.createDataFrame(rows, "doc_id long, text string")
    ).select("doc_id", "text")
    assert sorted(map(tuple, cleaned_df.collect()), key=str) == sorted(
        [*rows[:3], (2, ""), *rows[4:]], key=str
    )
