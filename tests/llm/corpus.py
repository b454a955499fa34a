"""Small synthetic test corpora and a brute-force reference for connected components."""

import random

from storeloss.sources.local import create_local_df

_SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu".split()


def random_text(num_words, seed):
    """Generate a text of ``num_words`` random pseudowords."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def table(spark, rows, schema="doc_id long, text string", partitions=3):
    return create_local_df(spark, rows, schema).repartition(partitions)


def with_conflicting_columns(docs):
    """Add columns to ``docs`` whose names collide with the operators' internal columns."""
    names = "id key row hash score size draw pool spans start node digest copies _salt a.b".split()
    return docs.selectExpr("*", *(f"'{name}' AS `{name}`" for name in names))


def classes(ids, is_linked):
    """Map each ID to (degree, root, is_root), where root is its connected component's lowest ID."""
    neighbours = {a: [b for b in ids if a != b and is_linked(a, b)] for a in ids}
    roots = {}
    for root in sorted(ids):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += neighbours[node]
    return {a: (len(neighbours[a]), roots[a], roots[a] == a) for a in ids}


def collect_by_id(df):
    """Collect a dict mapping the first column, which must be unique, to the remaining columns."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: tuple(row[1:]) for row in rows}


def uses_python(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))
