"""The payments metric model: the single source of truth for business metric definitions."""

from tillsight.functions.payments import ACQUIRER_REVENUE, APPROVED
from tillsight.operators.metrics import Dimension, Entity, Fact, Metric, MetricModel

FEES = "fee_lines"
AUTHS = "authorisations"
MERCHANTS = "merchants"
PRODUCTS = "payment_products"

# A fee line is attributed to its authorisation's merchant, regardless of its own merchant_id.
ENTITIES = (
    Entity(FEES, "fee_line_id", {AUTHS: "auth_id"}),
    Entity(
        AUTHS,
        "auth_id",
        {MERCHANTS: "merchant_id", PRODUCTS: "payment_product_id"},
        has_copies=True,
    ),
    Entity(MERCHANTS, "merchant_id"),
    Entity(PRODUCTS, "product_id"),
)

_IS_APPROVED = f"auth_result <=> '{APPROVED}'"
_IS_EARNED = f"fee_category <=> '{ACQUIRER_REVENUE}'"
_AMOUNT_TOTAL = "decimal(28,2)"
_FEE_TOTAL = "decimal(28,4)"

ATTEMPTS = Fact("attempts", AUTHS, "1")
APPROVALS = Fact("approvals", AUTHS, f"int({_IS_APPROVED})")
CHARGEBACKS = Fact("chargebacks", AUTHS, "int(chargeback_flag <=> true)")
APPROVED_EUR = Fact(
    "approved_eur",
    AUTHS,
    f"if({_IS_APPROVED} OR auth_amount IS NULL, auth_amount, 0)",
    _AMOUNT_TOTAL,
)
DISPUTED_EUR = Fact(
    "disputed_eur", AUTHS, "if(chargeback_flag, auth_amount, 0)", _AMOUNT_TOTAL
)
BILLED_EUR = Fact("billed_eur", FEES, "fee_amount_eur", _FEE_TOTAL)
EARNED_EUR = Fact(
    "earned_eur", FEES, f"if({_IS_EARNED}, fee_amount_eur, 0)", _FEE_TOTAL
)
ACCOUNTS = Fact("accounts", MERCHANTS, "1")

# Synonyms for dimensions and metrics, covering the terms used in the default requests and in user
# questions to the assistant.
SYNONYMS = {
    "auth_date": ("calendar day", "day"),
    "auth_month": ("calendar month", "month"),
    "decline_reason": ("cause of refusal",),
    "card_scheme": ("card brand", "network", "scheme"),
    "merchant_name": ("shop name",),
    "merchant_segment": ("size class",),
    "risk_tier": ("risk",),
    "acquiring_region": ("region",),
    "merchant_category": ("line of business",),
    "payment_channel": ("channel",),
    "fee_type": ("charge type",),
    "processed_volume": ("card turnover", "TPV", "volume"),
    "transaction_count": ("successful payments",),
    "auth_attempt_count": ("attempt count", "payments tried"),
    "approval_rate": ("pass rate",),
    "average_ticket": ("mean payment size",),
    "chargeback_count": ("payments charged back",),
    "chargeback_rate": ("dispute rate", "share charged back"),
    "disputed_volume": ("money charged back",),
    "merchant_count": ("number of merchants", "shops on our books"),
    "total_fees": ("fees billed", "gross fees"),
    "net_fee_revenue": ("fees we kept", "our revenue"),
}


def _dimension(name: str, table: str, sql: str | None = None) -> Dimension:
    return Dimension(name, table, sql or name, SYNONYMS.get(name, ()))


def _metric(name: str, fact: Fact, per: Fact | None = None, scale: int = 1) -> Metric:
    return Metric(name, fact, per, scale, SYNONYMS[name])


DIMENSIONS = (
    _dimension("auth_date", AUTHS, "date(auth_timestamp)"),
    _dimension("auth_month", AUTHS, "trunc(date(auth_timestamp), 'month')"),
    _dimension("auth_result", AUTHS),
    _dimension("decline_reason", AUTHS),
    _dimension("entry_mode", AUTHS),
    _dimension("card_scheme", AUTHS),
    _dimension("chargeback_reason", AUTHS),
    _dimension("merchant_id", MERCHANTS),
    _dimension("merchant_name", MERCHANTS, "dba_name"),
    _dimension("merchant_segment", MERCHANTS),
    _dimension("risk_tier", MERCHANTS),
    _dimension("acquiring_region", MERCHANTS),
    _dimension("country_code", MERCHANTS),
    _dimension("mcc", MERCHANTS),
    _dimension("merchant_category", MERCHANTS, "mcc_description"),
    _dimension("payment_product", PRODUCTS, "product_name"),
    _dimension("payment_channel", PRODUCTS, "channel"),
    _dimension("fee_type", FEES),
    _dimension("fee_category", FEES),
)

METRICS = (
    _metric("merchant_count", ACCOUNTS),
    _metric("auth_attempt_count", ATTEMPTS),
    _metric("transaction_count", APPROVALS),
    _metric("chargeback_count", CHARGEBACKS),
    _metric("processed_volume", APPROVED_EUR),
    _metric("disputed_volume", DISPUTED_EUR),
    _metric("approval_rate", APPROVALS, per=ATTEMPTS, scale=100),
    _metric("average_ticket", APPROVED_EUR, per=APPROVALS),
    _metric("chargeback_rate", CHARGEBACKS, per=APPROVALS, scale=100),
    _metric("total_fees", BILLED_EUR),
    _metric("net_fee_revenue", EARNED_EUR),
)

PAYMENTS = MetricModel(ENTITIES, DIMENSIONS, METRICS)
