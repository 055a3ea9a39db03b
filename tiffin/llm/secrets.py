"""Find passwords, keys and tokens in text, with SQL expressions alone.

Known forms are found by pattern. Beyond them, any long run of key characters
is a candidate: a window slides over it and its Shannon entropy is kept up to
date from the counts of the characters that enter and leave. Each class of
characters has its own threshold, and an allow-list takes out what only looks
random.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lower-case strings of which every match has one; quick to look for.
HINTS = {"assign": ("password", "passwd", "secret", "token", "api_key", "apikey"), "access": ("akia",)}
# Kind, pattern, group whose length counts, least length.
KNOWN_FORMS = (
    (
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
WINDOW = 20
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
# Class of a candidate, by the characters it is made of, and the least entropy in bits.
CLASSES = ((r"^[0-9A-Fa-f]+$", 3.0), (r"^[0-9a-z]+$|^[0-9A-Z]+$", 3.6), (r"", 3.8))
# Candidates that are no secrets: words without digits, numbers, dated names, fillers and UUIDs.
ALLOWED = (
    r"^[^0-9]*$",
    r"^[^A-Za-z]*$",
    r"^[A-Za-z]+([_-][A-Za-z]+)*[_-]?[0-9]{1,8}$",
    r"(?i)example|sample|changeme|placeholder|xxxx|0000000|1234567|abcdefg",
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
)

# Of a path only the parts that are no words, numbers or UUIDs can be a secret; a key can have slashes too.
PATH = r"^/|^[a-z_-]+(/[a-z0-9_-]*)+$"
PLAIN_PART = r"^[A-Za-z_-]*[0-9]{0,8}$|^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$"


def _with_matches(docs: DataFrame, name: str, text: str, pattern: str, group: int, hints: tuple[str, ...] = ()) -> DataFrame:
    """Add start, end and text of a group for every match of a pattern, leftmost first, without overlaps.

    The pieces between the matches and the matches themselves add up to the
    places, which regular expression functions don't return.
    """
    sql = "r'" + pattern.replace("'", r"\x27") + "'"
    spans = "array<struct<start:int,end:int,value:string>>"
    hinted = " or ".join(f"contains(_lower, '{h}')" for h in hints) or "true"
    return (
        docs.withColumn("_hit", F.expr(f"if({hinted}, regexp_extract_all({text}, {sql}, 0), cast(array() as array<string>))"))
        .withColumn("_value", F.expr("_hit") if group == 0 else F.expr(f"if(size(_hit) > 0, regexp_extract_all({text}, {sql}, {group}), _hit)"))
        .withColumn("_gap", F.expr(f"if(size(_hit) > 0, split({text}, {sql}, -1), _hit)"))
        .withColumn(
            name,
            F.expr(
                f"""aggregate(
                    arrays_zip(_gap, _hit, _value),
                    struct(0 as at, cast(array() as {spans}) as spans),
                    (a, x) -> struct(
                        a.at + length(x._gap) + coalesce(length(x._hit), 0) as at,
                        if(x._hit is null, a.spans, array_append(a.spans, struct(
                            a.at + length(x._gap) as start, a.at + length(x._gap) + length(x._hit) as end, x._value as value))) as spans),
                    a -> a.spans)"""
            ),
        )
        .drop("_hit", "_value", "_gap")
    )


def highest_entropy(text: str, window: int = WINDOW) -> str:
    """SQL for the highest Shannon entropy, in bits, of any `window` neighbouring characters.

    With n_c the count of character c in the window, the entropy is
    log2(window) - sum(n_c * log2(n_c)) / window. A step changes two counts, so
    only their terms of the sum are exchanged.
    """
    term = "if({0} > 1, {0} * log2({0}), 0D)"
    count = "coalesce(element_at(s.counts, {0}), 0)"
    # The candidate is split into an array of characters once, as substring() would count from its start each time.
    enter, leave = "get(c, i - 1)", f"get(c, i - 1 - {window})"
    grown = f"({count.format('x.enter')} + 1)"
    return f"""aggregate(
        element_at(transform(array(filter(split({text}, ''), c -> c <> '')), c -> transform(sequence(1, greatest(size(c), 1)), i -> struct({enter} as enter, if(i > {window}, {leave}, null) as leave, i as i))), 1),
        struct(map_from_arrays(cast(array() as array<string>), cast(array() as array<int>)) as counts, 0D as total, double('infinity') as least),
        (s, x) -> if(x.enter <=> x.leave,
            s,
            aggregate(
                array(struct(
                    s.total + {term.format(grown)} - {term.format(f"({grown} - 1)")}
                        + if(x.leave is null, 0D, {term.format(f"({count.format('x.leave')} - 1)")} - {term.format(count.format('x.leave'))}) as total,
                    map_concat(
                        map_filter(s.counts, (c, n) -> c <> x.enter and not c <=> x.leave),
                        map(x.enter, {grown}),
                        if(x.leave is null, map_from_arrays(cast(array() as array<string>), cast(array() as array<int>)),
                            map(x.leave, {count.format('x.leave')} - 1))) as counts)),
                s,
                (o, n) -> struct(n.counts as counts, n.total as total, if(x.i >= {window}, least(o.least, n.total), o.least) as least))),
        s -> log2({window}) - s.least / {window})"""


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets in each text, as `known` and `random` lists of spans.

    A span has `start` and `end` (code points, end exclusive), `kind` and
    `value`. `known` holds matches of the known forms, kind by kind leftmost
    and without overlaps; they are never suppressed. `random` holds candidates
    of high entropy that touch no known span and are not allowed. One row comes
    back for each input row, whatever its id; null and empty texts have no
    spans. Other columns are ignored.
    """
    out = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("_text")).withColumn("_lower", F.lower("_text"))
    for kind, pattern, group, _ in KNOWN_FORMS:
        out = _with_matches(out, f"_{kind}", "_text", pattern, group, HINTS.get(kind, ()))
    known = ", ".join(
        f"transform(filter(_{kind}, x -> length(x.value) >= {least}), x -> struct(x.start, {order} as place, '{kind}' as kind, x.end, x.value))"
        for order, (kind, _, _, least) in enumerate(KNOWN_FORMS)
    )
    out = out.withColumn("known", F.expr(f"array_sort(concat({known}))"))
    out = _with_matches(out, "_runs", "_text", CANDIDATE, 0)
    core = f"if(x.value rlike r'{PATH}', array_join(filter(split(x.value, '/'), p -> not p rlike r'{PLAIN_PART}'), ''), x.value)"
    allowed = " or ".join(f"x.core rlike r'{p}'" for p in ALLOWED)
    least = "case " + " ".join(f"when x.core rlike r'{p}' then {bits}D" for p, bits in CLASSES) + " end"
    random = f"""transform(
        filter(transform(_runs, x -> struct(x.start, x.end, x.value, {core} as core)), x -> not ({allowed})
            and not exists(known, k -> k.start < x.end and x.start < k.end)
            and {highest_entropy('x.core')} >= {least}),
        x -> struct(x.start, {len(KNOWN_FORMS)} as place, 'entropy' as kind, x.end, x.value))"""
    return out.select(id_col, "known", F.expr(random).alias("random"))
