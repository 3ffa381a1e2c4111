"""Column expressions for weighting and ranking k-mers."""

from pyspark.sql import Column
from pyspark.sql.functions import col, ln, rint, try_divide


def idf(n_docs: Column, doc_freq: Column, *, smooth: bool = False) -> Column:
    """Compute inverse document frequency. A k-mer in every document scores 0, or 1 if smoothed."""
    if smooth:
        return ln((n_docs + 1) / (doc_freq + 1)) + 1
    return ln(n_docs / doc_freq)


def quantize_score(score: Column, decimals: int) -> Column:
    """Quantize ``score`` into a sort key so that floating-point noise does not break ties."""
    return rint(score * 10.0**decimals)


def ranking_score() -> Column:
    """Return a within-document TF-IDF sort key: count times IDF, quantized to six decimals."""
    return quantize_score(col("kmer_count") * col("idf"), 6)


def chi_square(a: Column, b: Column, c: Column, d: Column) -> Column:
    """Compute Pearson's chi-square for [[a, b], [c, d]], or null if a marginal total is 0."""
    determinant = (a * d - b * c).cast("double")
    marginal_product = (a + b).cast("double") * (c + d) * (a + c) * (b + d)
    return try_divide((a + b + c + d) * determinant * determinant, marginal_product)
