"""Exact settlement arithmetic. Every operand is a decimal; a float never enters the sums."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_FEE_RATE = Decimal("0.25")


def processing_fee(total: Column, rate: Decimal = DEFAULT_FEE_RATE) -> Column:
    """total x rate rounded to cents, halves away from zero (round, not bround)."""
    return F.round(total * F.lit(Decimal(rate)), 2).cast("decimal(21,2)")


def restaurant_reward(total: Column, fee: Column, bonus_payment: Column) -> Column:
    """What the restaurant keeps: total less the fee and the part paid with bonuses; may be negative."""
    return (total - fee - bonus_payment).cast("decimal(22,5)")


def exact_sum(c: Column) -> Column:
    return F.sum(c).cast("decimal(38,5)")
