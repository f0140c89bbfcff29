"""Statistical helpers.

All but ``normal_scores``, which takes NumPy arrays, build ``Column`` expressions
from built-in functions and run without a Python worker.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Coefficients of Wichura's algorithm AS 241 (PPND16, Applied Statistics 1988)
# for the inverse standard normal CDF; split points 0.425 and 5.
_AS241_A = (3.3871328727963666080e0, 1.3314166789178437745e2, 1.9715909503065514427e3,
            1.3731693765509461125e4, 4.5921953931549871457e4, 6.7265770927008700853e4,
            3.3430575583588128105e4, 2.5090809287301226727e3)
_AS241_B = (1.0, 4.2313330701600911252e1, 6.8718700749205790830e2, 5.3941960214247511077e3,
            2.1213794301586595867e4, 3.9307895800092710610e4, 2.8729085735721942674e4,
            5.2264952788528545610e3)
_AS241_C = (1.42343711074968357734e0, 4.63033784615654529590e0, 5.76949722146069140550e0,
            3.64784832476320460504e0, 1.27045825245236838258e0, 2.41780725177450611770e-1,
            2.27238449892691845833e-2, 7.74545014278341407640e-4)
_AS241_D = (1.0, 2.05319162663775882187e0, 1.67638483018380384940e0, 6.89767334985100004550e-1,
            1.48103976427480074590e-1, 1.51986665636164571966e-2, 5.47593808499534494600e-4,
            1.05075007164441684324e-9)
_AS241_E = (6.65790464350110377720e0, 5.46378491116411436990e0, 1.78482653991729133580e0,
            2.96560571828504891230e-1, 2.65321895265761230930e-2, 1.24266094738807843860e-3,
            2.71155556874348757815e-5, 2.01033439929228813265e-7)
_AS241_F = (1.0, 5.99832206555887937690e-1, 1.36929880922735805310e-1, 1.48753612908506148525e-2,
            7.86869131145613259100e-4, 1.84631831751005468180e-5, 1.42151175831644588870e-7,
            2.04426310338993978564e-15)


def normal_scores(p: np.ndarray) -> np.ndarray:
    """Inverse standard normal CDF of probabilities in (0, 1) by AS 241."""
    centred, tail = p - 0.5, np.sqrt(-np.log(np.minimum(p, 1 - p)))
    r = 0.180625 - centred * centred
    central = centred * np.polyval(_AS241_A[::-1], r) / np.polyval(_AS241_B[::-1], r)
    near = np.polyval(_AS241_C[::-1], tail - 1.6) / np.polyval(_AS241_D[::-1], tail - 1.6)
    far = np.polyval(_AS241_E[::-1], tail - 5) / np.polyval(_AS241_F[::-1], tail - 5)
    return np.where(np.abs(centred) <= 0.425, central, np.copysign(np.where(tail <= 5, near, far), centred))


def hash_uniform(*parts: Column | str) -> Column:
    """Uniform draw in (0, 1) from the md5 of the joined key parts.

    The first 13 hex digits give a 52-bit integer; adding 0.5 and dividing by
    2**52 keeps the draw strictly inside (0, 1).  The same key gives the same
    draw on any partitioning, any executor and any retry.
    """
    key = F.concat_ws("|", *[F.col(p) if isinstance(p, str) else p.cast("string") for p in parts])
    bits = F.conv(F.substring(F.md5(key), 1, 13), 16, 10).cast("double")
    return (bits + F.lit(0.5)) / F.lit(float(2 ** 52))


def hash_normal(*parts: Column | str) -> Column:
    """Standard normal draw by Box-Muller from two hashed uniforms."""
    u1 = hash_uniform(*parts, F.lit("u1"))
    u2 = hash_uniform(*parts, F.lit("u2"))
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * 3.141592653589793) * u2)


def sigmoid(x: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-x))


def array_present(arr: Column) -> Column:
    """Array without NULL and NaN elements."""
    return F.filter(arr, lambda x: x.isNotNull() & ~F.isnan(x))


def interpolated_quantile(sorted_arr: Column, n: Column, prob: float) -> Column:
    """Quantile of a sorted array, interpolated at position prob * (n - 1)."""
    pos = F.lit(prob) * (n - F.lit(1))
    lo = F.floor(pos).cast("int")
    hi = F.ceil(pos).cast("int")
    a = F.element_at(sorted_arr, lo + 1)
    b = F.element_at(sorted_arr, hi + 1)
    return F.when(n > 0, a + (b - a) * (pos - lo))
