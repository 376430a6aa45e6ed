"""Find credentials in whole texts with built-in column functions only.

Three patterns find credentials of known form. Strings of unknown form are
found by the Shannon entropy of a window that slides over them one character
at a time, with a threshold for each character class.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Pattern:
    """A kind of credential; matches with fewer than ``least`` characters in ``group`` are dropped."""

    kind: str
    regex: str
    hint: str
    group: int
    least: int


PATTERNS = (
    Pattern("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", r"(?i:passw|secret|token|api_?key)", 2, 6),
    Pattern("access", r"AKIA[A-Z0-9]+", "AKIA", 0, 20),
    Pattern("hex", r"[0-9a-f]{24,}", r"[0-9a-f]{24}", 0, 24),
)


@dataclass(frozen=True)
class CharacterClass:
    """Strings of an alphabet whose window entropy reaches ``bits`` look random."""

    kind: str
    alphabet: str
    bits: float


#: In the order in which a string is tried.
CLASSES = (
    CharacterClass("random_hex", "0123456789ABCDEFabcdef", 3.0),
    CharacterClass("random_text", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-", 3.6),
)
WINDOW = 20
RANDOM_HINT = f"[{CLASSES[-1].alphabet}]{{{WINDOW}}}"
#: Strings that are no credentials, however mixed: numbers, UUIDs, dates, placeholders.
ALLOWED = (
    r"^[0-9+/_-]+$",
    r"^[0-9a-fA-F]{8}-([0-9a-fA-F]{4}-){3}[0-9a-fA-F]{12}$",
    r"(?i)example|placeholder|xxxx|0123456789|abcdefgh",
)
#: Forms of words and paths of words; these are no credentials where the letters look like words, too.
WORD_FORMS = (
    r"^[A-Za-z]*([+/_-]+[A-Za-z]*)*$",
    r"^/?([A-Za-z]+[0-9]{0,4}[/_-])*[A-Za-z]+[0-9]{0,4}$",
)
#: The letters that often follow each letter in English, French, German and Spanish words and in identifiers.
FOLLOWERS = {
    "a": "abcdegilmnoprstuvy", "b": "aeloruy", "c": "aehiklotu", "d": "aeiosu", "e": "abcdefghilmnopqrstuvwxz", "f": "eiort", "g": "aehir",
    "h": "abehilnorst", "i": "abcdefgilmnoprstv", "j": "a", "k": "ei", "l": "aeilosuy", "m": "aeiop", "n": "abcdeghiklmnopqrstuvy",
    "o": "abcdefgilmnoprstuvw", "p": "aefiloprtuy", "q": "u", "r": "abcdeghiklmnorstuy", "s": "acdeghilmoprstu", "t": "abehilorstuwyz",
    "u": "abceilmnoprstx", "v": "aeio", "w": "aehio", "x": "et", "y": "o", "z": "eu",
}
#: Words have at least this percentage of such pairs; about one in three pairs of random letters is one.
WORD_PAIRS = 75
#: A part with so many letters must look like words on its own.
LONG_PART = 12
#: Texts are scanned in blocks of so many characters, so that work grows in proportion to a text's length.
BLOCK_CHARS = 4000
#: A block goes on to the next place that lies within no credential: before a character
#: that none has, or a space between two words.
BLOCK = rf"""(?s).{{{BLOCK_CHARS}}}.*?(?=[^A-Za-z0-9+/_.=\x20:"'-]|(?<=[A-Za-z0-9])\x20[A-Za-z0-9]|\z)|.+"""
SPANS = "array<struct<start:int,rank:int,kind:string,end:int,value:string>>"


def spans(text: Column, regex: str, kind: str, rank: int, group: int = 0, least: int = 1) -> Column:
    """Places of a pattern's leftmost matches, in code points: the lengths of what lies between them, added up."""
    hits = F.regexp_extract_all(text, F.lit(regex), F.lit(0))
    between = F.split(text, regex, -1)
    checked = F.regexp_extract_all(text, F.lit(regex), F.lit(group)) if group else hits
    parts = F.arrays_zip(hits.alias("hit"), F.slice(between, 1, F.size(hits)).alias("gap"), checked.alias("part"))
    none = F.from_json(F.lit("[]"), SPANS)
    return F.aggregate(
        parts,
        F.struct(F.lit(0).alias("at"), none.alias("found")),
        lambda s, p: F.struct(
            (s["at"] + F.length(p["gap"]) + F.length(p["hit"])).alias("at"),
            F.when(
                F.length(p["part"]) >= least,
                F.concat(s["found"], F.array(F.struct(
                    (s["at"] + F.length(p["gap"])).alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
                    (s["at"] + F.length(p["gap"]) + F.length(p["hit"])).alias("end"), p["hit"].alias("value"),
                ))),
            ).otherwise(s["found"]).alias("found"),
        ),
        lambda s: s["found"],
    )


def weighted(count: Column) -> Column:
    """count * log2(count), 0 for 0."""
    return F.when(count > 0, count * F.log2(count.cast("double"))).otherwise(F.lit(0.0))


def window_entropy(value: Column, alphabet: str, window: int = WINDOW) -> Column:
    """The highest entropy, in bits, of any ``window`` characters in a row.

    The window's character counts and their sum of count * log2(count) are
    carried along: each step counts one character in and one out.
    """
    codes = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(alphabet), c))
    pairs = F.arrays_zip(codes.alias("new"), F.concat(F.array_repeat(F.lit(0), window), codes).alias("old"))
    steps = F.slice(pairs, F.lit(1), F.length(value))

    def step(s: Column, p: Column) -> Column:
        arriving = F.when(p["new"] == p["old"], 0.0).otherwise(weighted(s["counts"][p["new"]] + 1) - weighted(s["counts"][p["new"]]))
        leaving = F.when((p["new"] == p["old"]) | (p["old"] == 0), 0.0).otherwise(weighted(s["counts"][p["old"]] - 1) - weighted(s["counts"][p["old"]]))
        total = s["total"] + arriving + leaving
        counts = F.transform(s["counts"], lambda n, i: n + (i == p["new"]).cast("int") - ((i == p["old"]) & (i > 0)).cast("int"))
        full = s["n"] + 1 >= window
        bits = F.log2(F.lit(float(window))) - total / window
        return F.struct((s["n"] + 1).alias("n"), counts.alias("counts"), total.alias("total"), F.when(full, F.greatest(s["best"], bits)).otherwise(s["best"]).alias("best"))

    start = F.struct(F.lit(0).alias("n"), F.array_repeat(F.lit(0), len(alphabet) + 1).alias("counts"), F.lit(0.0).alias("total"), F.lit(0.0).alias("best"))
    return F.aggregate(steps, start, step, lambda s: s["best"])


def any_of(conditions) -> Column:
    return reduce(lambda a, b: a | b, conditions)


def looks_like_words(value: Column) -> Column:
    """Whether a string's letters, and those of each long part, follow each other as in words.

    Words in camel case are judged one by one; capitals around a single small letter are in none.
    """

    def common(part: Column) -> Column:
        words = F.regexp_replace(part, "(?<=[a-z])(?=[A-Z])", " ")
        pairs = "|".join(f"{a}(?=[{b}])" for a, b in FOLLOWERS.items())
        return F.regexp_count(words, F.lit(f"(?i){pairs}")) * 100 >= F.regexp_count(words, F.lit("[A-Za-z](?=[A-Za-z])")) * WORD_PAIRS

    parts = F.regexp_extract_all(value, F.lit(f"[A-Za-z]{{{LONG_PART},}}"), F.lit(0))
    return ~value.rlike("[A-Z][a-z][A-Z]") & F.forall(F.concat(F.array(value), parts), common)


def allowed(value: Column) -> Column:
    """Whether a string is of a form that no credential has."""
    return any_of(value.rlike(a) for a in ALLOWED) | (any_of(value.rlike(w) for w in WORD_FORMS) & looks_like_words(value))


def random_strings(text: Column, known: Column) -> Column:
    """Strings that look random, are not allowed and do not lie within a known credential."""
    either = CLASSES[-1].alphabet
    run = f"(?<![{either}])[{either}]{{{WINDOW},}}"
    found = F.filter(
        spans(text, run, "", len(PATTERNS)),
        lambda s: ~allowed(s["value"]) & ~F.exists(known, lambda k: (k["start"] <= s["start"]) & (s["end"] <= k["end"])),
    )

    def classed(s: Column) -> Column:
        kind = F.lit(None).cast("string")
        for c in reversed(CLASSES):
            random = window_entropy(s["value"], c.alphabet) >= c.bits
            kind = F.when(s["value"].rlike(f"^[{c.alphabet}]+$"), F.when(random, c.kind)).otherwise(kind)
        return F.struct(s["start"].alias("start"), s["rank"].alias("rank"), kind.alias("kind"), s["end"].alias("end"), s["value"].alias("value"))

    return F.filter(F.transform(found, classed), lambda s: s["kind"].isNotNull())


def block_secrets(block: Column) -> Column:
    """The credentials of one block of a text, in order."""
    none = F.from_json(F.lit("[]"), SPANS)
    base = F.concat(*(
        F.when(block.rlike(p.hint), spans(block, p.regex, p.kind, i, p.group, p.least)).otherwise(none) for i, p in enumerate(PATTERNS)
    ))

    def with_random(known: Column) -> Column:
        added = F.when(block.rlike(RANDOM_HINT), random_strings(block, known)).otherwise(none)
        return F.array_sort(F.concat(known, added))

    # An array of one element gives the known credentials a name, so that they are found once.
    return F.transform(F.array(base), with_random)[0]


def scanned_blocks(text: Column) -> Column:
    """A text's blocks, each with its credentials (places count from the block's start); null for texts without any."""
    hinted = any_of(text.rlike(h) for h in (RANDOM_HINT, *(p.hint for p in PATTERNS)))
    blocks = F.regexp_extract_all(text, F.lit(BLOCK), F.lit(0))
    return F.when(hinted, F.transform(blocks, lambda b: F.struct(b.alias("text"), block_secrets(b).alias("secrets"))))


def moved(secrets: Column, by: Column) -> Column:
    """Credentials with their places shifted."""
    return F.transform(secrets, lambda s: F.struct(
        (s["start"] + by).alias("start"), s["rank"].alias("rank"), s["kind"].alias("kind"), (s["end"] + by).alias("end"), s["value"].alias("value")
    ))


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``secrets``: every credential's start, end (exclusive, in code points), kind and value, in order.

    Null and empty texts have none. Repeated rows are each scanned. A column
    named ``secrets`` is replaced.
    """
    row = F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("_row")
    scanned = docs.select(row, scanned_blocks(docs[f"`{text}`"]).alias("_blocks"))
    starts = F.aggregate(
        "_blocks", F.array(F.lit(0)), lambda at, b: F.concat(at, F.array(F.element_at(at, -1) + F.length(b["text"])))
    )
    placed = F.flatten(F.zip_with("_blocks", F.slice(starts, F.lit(1), F.size("_blocks")), lambda b, at: moved(b["secrets"], at)))
    found = F.when(F.col("_blocks").isNotNull(), placed).otherwise(F.from_json(F.lit("[]"), SPANS))
    return scanned.select(*(F.col("_row")[c].alias(c) for c in docs.columns if c != "secrets"), found.alias("secrets"))


def redact(docs: DataFrame, mark: str = "[SECRET]", text: str = "text") -> DataFrame:
    """Replace every credential in the texts by ``mark``; overlapping ones by a single mark.

    Null and empty texts stay as they are, and repeated rows are each redacted.
    """

    def clean(block: Column) -> Column:
        whole = block["text"]
        cut = F.aggregate(
            block["secrets"],
            F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
            lambda s, x: F.struct(
                F.greatest(s["at"], x["end"]).alias("at"),
                F.when(x["start"] < s["at"], s["out"]).otherwise(F.concat(s["out"], F.substring(whole, s["at"] + 1, x["start"] - s["at"]), F.lit(mark))).alias("out"),
            ),
            lambda s: F.concat(s["out"], F.substring(whole, s["at"] + 1, F.length(whole))),
        )
        return F.when(F.size(block["secrets"]) > 0, cut).otherwise(whole)

    row = F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("_row")
    scanned = docs.select(row, scanned_blocks(docs[f"`{text}`"]).alias("_blocks"))
    redacted = F.when(F.col("_blocks").isNotNull(), F.array_join(F.transform("_blocks", clean), "")).otherwise(F.col("_row")[text])
    return scanned.select(*((redacted if c == text else F.col("_row")[c]).alias(c) for c in docs.columns))
