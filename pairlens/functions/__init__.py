"""Scalar building blocks: native Column expressions and Arrow-batched UDFs."""
