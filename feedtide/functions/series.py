"""Statistics over a short time series stored as an array, with the latest value first."""

# Wide enough to square the counts of any table without rounding or overflow.
_EXACT_DECIMAL_TYPE = "DECIMAL(38, 0)"


def count_active_buckets(series: str) -> str:
    """Count the non-zero values."""
    return f"CAST(size(array_remove({series}, 0)) AS BIGINT)"


def total(series: str) -> str:
    """Sum a series of counts."""
    return f"aggregate({series}, 0L, (running, c) -> running + c)"


def plain_mean(series: str) -> str:
    """Compute the arithmetic mean, or 0 for an empty series."""
    return f"(aggregate({series}, 0D, (running, c) -> running + c) / greatest(size({series}), 1))"


def weighted_mean(series: str) -> str:
    """Compute the recency-weighted mean, with weights decreasing linearly to 1 for the oldest value."""
    weighted_sum = (
        f"aggregate({_apply_recency_weights(series)}, 0D, (running, c) -> running + c)"
    )
    return f"({weighted_sum} / greatest({_total_weight(series)}, 1))"


def rms_deviation(series: str, centre: str) -> str:
    """Compute the root mean square deviation from ``centre``, or 0 for an empty series."""
    sum_of_squares = f"aggregate({series}, 0D, (running, c) -> running + (c - {centre}) * (c - {centre}))"
    return f"sqrt({sum_of_squares} / greatest(size({series}), 1))"


def is_latest_spike(series: str, num_sigmas: int) -> str:
    """Check whether the latest count exceeds the weighted mean by more than ``num_sigmas`` RMS deviations.

    Both sides are scaled to integers and squared, so rounding errors cannot affect ties. The first
    condition uses Chebyshev's bound on the number of outliers to short-circuit for most rows.
    """
    size = f"size({series})"
    weight = _total_weight(series)
    weighted_sum = (
        f"CAST({total(_apply_recency_weights(series))} AS {_EXACT_DECIMAL_TYPE})"
    )
    scaled_deviation = f"({weight} * {series}[0] - {weighted_sum})"
    scaled_variance = (
        f"({weight} * {weight} * {_sum_of_squares(series)} - 2 * {weight} * {weighted_sum} * {total(series)}"
        f" + {size} * {weighted_sum} * {weighted_sum})"
    )
    return f"""
        CASE WHEN size(filter({series}, c -> c >= {series}[0])) * {num_sigmas**2} >= {size} THEN false
             ELSE {scaled_deviation} > 0 AND {size} * {scaled_deviation} * {scaled_deviation} > {num_sigmas**2} * {scaled_variance} END"""


def sigma_clip(series: str, num_sigmas: int) -> str:
    """Iteratively remove counts more than ``num_sigmas`` standard deviations above the mean, until convergence.

    Returns a struct of the remaining counts (``kept``) and the number of ``passes`` that removed outliers.
    The comparison uses exact integer arithmetic, as in `is_latest_spike`.
    """
    scaled_deviation = "(size(state.kept) * c - sums.total)"
    scaled_variance = "(size(state.kept) * sums.squares - sums.total * sums.total)"
    sums = f"""named_struct(
        'total', CAST({total("state.kept")} AS {_EXACT_DECIMAL_TYPE}), 'squares', {_sum_of_squares("state.kept")})"""
    inliers = f"""transform(array({sums}), sums ->
        filter(state.kept, c -> {scaled_deviation} <= 0 OR {scaled_deviation} * {scaled_deviation} <= {num_sigmas**2} * {scaled_variance}))"""
    return f"""aggregate(
        {series},
        named_struct('kept', {series}, 'passes', 0L, 'settled', false),
        (state, unused) -> if(state.settled, state, transform({inliers}, rest -> named_struct(
            'kept', rest,
            'passes', state.passes + if(size(rest) < size(state.kept), 1, 0),
            'settled', size(rest) = size(state.kept)))[0]))"""


def _apply_recency_weights(series: str) -> str:
    return f"transform({series}, (c, age) -> c * (size({series}) - age))"


def _total_weight(series: str) -> str:
    return f"(size({series}) * (size({series}) + 1) div 2)"


def _sum_of_squares(series: str) -> str:
    square = f"CAST(c AS {_EXACT_DECIMAL_TYPE}) * c"
    return f"aggregate({series}, CAST(0 AS {_EXACT_DECIMAL_TYPE}), (running, c) -> running + {square})"
