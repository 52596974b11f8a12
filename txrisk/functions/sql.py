"""Helpers for building Spark SQL expression strings.

Wide projections are passed to Spark as SQL strings, which takes one call per column instead of one per operator.
"""

from collections.abc import Iterable, Sequence

# Money is summed in decimal, so totals are exact and independent of partitioning and order.
MONEY_TYPE = "decimal(22, 9)"


def double(value: float | None) -> str:
    """Return a full-precision double literal. Supports infinity."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def text(value: str) -> str:
    """Return an escaped string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def string_array_literal(values: Iterable[str]) -> str:
    """Return an array literal of strings."""
    return f"array({', '.join(map(text, values))})"


def numeric_array_literal(values: Sequence[float], element_type: str = "double") -> str:
    """Return a numeric array literal that is cheap to parse at any length; the optimiser constant-folds it."""
    elements = (
        f"split('{','.join(map(str, values))}', ',')" if len(values) else "array()"
    )
    return f"CAST({elements} AS array<{element_type}>)"


def let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` within ``body``, so it is evaluated once however often it is referenced."""
    return f"transform(array({value}), {name} -> {body})[0]"


def without_codegen(value: str) -> str:
    """Wrap ``value`` in an identity lambda to exclude its projection from whole-stage code generation.

    A fused stage is one method, and the JVM does not JIT-compile methods above 8,000 bytes. A projection that
    contains a lambda is generated separately, in small methods, which is several times faster for long projections.
    """
    return let("_same", value, "_same")


def count_leading(length: int, condition: str) -> str:
    """Count the indexes below ``length`` that satisfy ``condition``, using binary search.

    ``{0}`` in ``condition`` is the index placeholder. Matching indexes must precede all non-matching ones.
    """
    steps = numeric_array_literal(
        [1 << bit for bit in reversed(range(length.bit_length()))], "int"
    )
    can_advance = f"_n + _step <= {length} AND {condition.format('_n + _step - 1')}"
    return f"aggregate({steps}, 0, (_n, _step) -> IF({can_advance}, _n + _step, _n))"


def count_at_most(sorted_array: str, length: int, value: str) -> str:
    """Count the elements ``<= value`` in an array sorted in ascending order."""
    return count_leading(length, f"{sorted_array}[{{0}}] <= {value}")


def uniform(key: str, seed: int, draw: int = 0) -> str:
    """Hash key, seed and draw to a uniform value in (0, 1), deterministic across task retries and partitionings."""
    return f"((shiftrightunsigned(xxhash64(bigint({key}), {seed}, {draw}), 12) + 0.5d) / {1 << 52})"


def standard_normal(key: str, seed: int, draw: int = 0) -> str:
    """Generate a standard normal value from the uniform draws ``draw`` and ``draw + 1`` (Box-Muller)."""
    return f"(sqrt(-2 * ln({uniform(key, seed, draw)})) * cos(2 * pi() * {uniform(key, seed, draw + 1)}))"


def is_close(value: str, expected: str, tolerance: float = 1e-4) -> str:
    """Check null-safe equality within an absolute plus relative tolerance."""
    max_diff = f"{double(tolerance)} + {double(tolerance)} * abs(double({expected}))"
    return f"({value} <=> {expected} OR coalesce(abs(double({value}) - double({expected})) <= {max_diff}, false))"
