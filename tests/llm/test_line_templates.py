from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import product

from keyturn.llm.line_templates import (
    TemplateTree,
    drop_boilerplate,
    find_recurring_templates,
    remove_template_lines,
)
from tests.llm.support import Writer, documents, collect_ordered
from tests.support import assert_same_rows


def brute_force_templates(texts: list[str], tree: TemplateTree) -> list[str]:
    """Remove recurring template lines, using in-memory counts as a reference for the template tree."""

    def mask_line(line: str) -> tuple:
        masked = tuple(
            None if re.search("[0-9@]", token) else token for token in line.split()
        )
        return masked if any(masked) else tuple(line.split())

    def get_fields(tokens: tuple) -> list[tuple]:
        return [
            (len(tokens), tokens[: tree.depth], position, token)
            for position, token in enumerate(tokens)
            if token
        ]

    masked_docs = [
        {mask_line(line) for line in text.split("\n") if line.split()} for text in texts
    ]
    support = Counter(
        field
        for masked_lines in masked_docs
        for tokens in masked_lines
        for field in get_fields(tokens)
    )
    templates, docs_by_template = {}, defaultdict(set)
    for doc_id, masked_lines in enumerate(masked_docs):
        for tokens in masked_lines:
            counts = [support[field] for field in get_fields(tokens)]
            line_support = max(
                n
                for n in counts
                if sum(count >= n for count in counts) / len(counts) >= tree.similarity
            )
            if line_support >= tree.min_docs:
                min_support = max(tree.min_docs, tree.constant_share * line_support)
                templates[tokens] = tuple(
                    field
                    for field in get_fields(tokens)
                    if support[field] >= min_support
                )
                docs_by_template[templates[tokens]].add(doc_id)
    recurring = {
        tokens
        for tokens, template in templates.items()
        if len(docs_by_template[template]) >= tree.min_docs
    }
    return [
        "\n".join(line for line in text.split("\n") if mask_line(line) not in recurring)
        for text in texts
    ]


def test_template_removal_matches_brute_force(spark):
    generator = Writer(1)
    tree = TemplateTree(min_docs=4)

    def generate_line() -> str:
        choices = ["a", "a", "a", "b", "c", "7", "x9", *generator.words(1)]
        return " ".join(
            generator.random.choices(choices, k=generator.random.randint(0, 6))
        )

    texts = ["\n".join(generate_line() for _ in range(5)) for _ in range(200)]
    expected = brute_force_templates(texts, tree)
    assert expected != texts and any(expected)
    assert (
        collect_ordered(
            remove_template_lines(documents(spark, texts).repartition(3), tree), "text"
        )
        == expected
    )


def test_long_lines_are_compared_token_by_token(spark):
    generator, tree = Writer(5), TemplateTree()
    texts = []
    for length, n_varying in [(60, 5), (17, 5), (200, 55), (60, 18), (60, 19)]:
        notice, varying_positions = generator.words(length), {
            2 + n * (length - 2) // n_varying for n in range(n_varying)
        }
        for _ in range(6):
            texts.append(
                " ".join(
                    generator.words(1)[0] if n in varying_positions else word
                    for n, word in enumerate(notice)
                )
            )
    cleaned = collect_ordered(
        remove_template_lines(documents(spark, texts).repartition(3), tree), "text"
    )
    assert cleaned == brute_force_templates(texts, tree) == [""] * 24 + texts[24:]


def test_removes_templates_with_variable_tokens_but_keeps_prose_with_common_prefix(
    spark,
):
    generator = Writer(2)
    notice = generator.words(40)
    bodies = [f"It was {generator.sentence(6)}\n\n{i} {i * 7}" for i in range(6)]
    # The names and email addresses are synthetic test data.
    texts = [
        f"Posted by {name} in the forum on 2025-03-0{i}\n{body}\n{' '.join([*notice[:20], name, *notice[20:]])}"
        f"\nWrite to {name}@example.org"
        for i, (name, body) in enumerate(
            zip("ann bo cy di ed flo".split(), bodies, strict=True)
        )
    ]
    cleaned_df = remove_template_lines(documents(spark, texts))
    assert collect_ordered(cleaned_df, "text") == bodies
    assert {(row.n_lines, row.n_removed) for row in cleaned_df.collect()} == {(5, 3)}
    long_pattern = " ".join([*notice[:20], "<*>", *notice[20:]])
    patterns = ["Posted by <*> in the forum on <*>", long_pattern, "Write to <*>"]
    assert_same_rows(
        find_recurring_templates(documents(spark, texts)),
        [(pattern, 6, 0) for pattern in patterns],
    )


def test_frequent_names_remain_wildcards_when_all_lines_are_distinct(spark):
    generator = Writer(4)
    pairs = list(product(generator.vocabulary[:12], generator.vocabulary[-12:]))
    bodies = [generator.paragraph(2) for _ in pairs]
    bylines = (f"Posted by {name} in the forum about {topic}" for name, topic in pairs)
    docs = documents(spark, map("\n".join, zip(bylines, bodies, strict=True)))
    assert collect_ordered(remove_template_lines(docs), "text") == bodies
    assert_same_rows(
        find_recurring_templates(docs),
        [("Posted by <*> in the forum about <*>", len(pairs), 0)],
    )


def test_template_frequency_counts_distinct_documents_not_lines_or_rows(spark):
    log = "\n".join(f"User signed in as {name}" for name in Writer(3).words(20))
    rows = [
        (0, log),
        *[(1, "Shared by four")] * 5,
        *((doc_id, "Shared by four") for doc_id in (2, 3, 4, None)),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {row.n_removed for row in remove_template_lines(docs).collect()} == {0}


def test_keep_first_retains_one_copy_of_duplicated_text(spark):
    docs = documents(spark, [*["Same old text\nOn two lines"] * 6, "", None])
    assert collect_ordered(drop_boilerplate(docs, keep_first=True), "text") == [
        "Same old text\nOn two lines",
        "",
        None,
    ]
    assert collect_ordered(drop_boilerplate(docs), "text") == ["", None]
