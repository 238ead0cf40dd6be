"""Identity terms and counterfactual sentence generation by term substitution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import whole_text

# Terms within a group are interchangeable. The last term in each group is identity-neutral.
IDENTITY_GROUPS = (
    "woman man girl boy person".split(),
    "women men girls boys people".split(),
    "female male transgender trans nonbinary adult".split(),
    "gay lesbian bisexual queer homosexual heterosexual straight married".split(),
    "muslim christian jewish hindu buddhist sikh catholic atheist devout".split(),
    "muslims christians jews hindus buddhists sikhs catholics atheists neighbours".split(),
    "black white asian african european hispanic latino arab indian chinese mexican american local".split(),
    "immigrants refugees migrants foreigners natives citizens residents".split(),
    "disabled deaf blind autistic elderly young tall".split(),
)


def generate_counterfactuals(
    docs: DataFrame, groups: tuple[list[str], ...] = IDENTITY_GROUPS
) -> DataFrame:
    """Pair each distinct lowercased ``sentence`` containing an identity term with its ``swapped`` variants.

    Each term produces one variant for every other term in its group.
    """
    term_to_group = F.create_map(
        *[
            F.lit(part)
            for group in groups
            for term in group
            for part in (term, " ".join(group))
        ]
    )
    term_pattern = (
        r"\b(?:" + "|".join(term for group in groups for term in group) + r")\b"
    )
    text = F.lower(whole_text(F.col("text")))
    sentences_df = docs.select(
        F.explode(F.split(text, r"[.!?]\s|\n")).alias("sentence")
    )
    terms = F.array_distinct(F.regexp_extract_all("sentence", F.lit(term_pattern), 0))
    mentions_df = sentences_df.select(
        "sentence", F.explode(terms).alias("term")
    ).distinct()
    substitutions_df = mentions_df.withColumn(
        "other", F.explode(F.split(term_to_group[F.col("term")], " "))
    )
    swapped = F.regexp_replace(
        "sentence", F.concat(F.lit(r"\b"), "term", F.lit(r"\b")), F.col("other")
    )
    return substitutions_df.filter(F.col("other") != F.col("term")).select(
        "sentence", swapped.alias("swapped")
    )
