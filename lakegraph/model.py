"""Declarative specs: tables, keys, foreign keys, graph labels and relationship rules.

Operators never name a table; they take these specs. ``INSURANCE`` is the example
model for the insurer's policy, claims, servicing and contact-centre extracts.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Column:
    """A declared column: name, Spark type and an optional maximum text length."""

    name: str
    dtype: T.DataType
    max_len: int | None = None


@dataclass(frozen=True)
class TableSpec:
    """A source table: its declared columns (key first) and its graph label."""

    name: str
    label: str
    columns: tuple[Column, ...]

    @property
    def key(self) -> str:
        return self.columns[0].name

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")


@dataclass(frozen=True)
class Relationship:
    """A foreign key projected as an edge from the parent row to the child row."""

    rel_type: str
    parent: str
    child: str
    fk: str
    cardinality: str = "1:M"

    def __post_init__(self) -> None:
        if self.cardinality not in ("1:M", "1:1"):
            raise ValueError(f"{self.rel_type}: unknown cardinality {self.cardinality!r}")


@dataclass(frozen=True)
class ForeignKey:
    """A documented foreign key; the parent table may be absent from the sources."""

    child: str
    column: str
    parent: str


@dataclass(frozen=True)
class Model:
    tables: tuple[TableSpec, ...]
    relationships: tuple[Relationship, ...]
    foreign_keys: tuple[ForeignKey, ...] = field(default_factory=tuple)
    key_rule_ids: dict[str, tuple[str, ...]] = field(default_factory=dict)

    def table(self, name: str) -> TableSpec:
        for t in self.tables:
            if t.name == name:
                return t
        raise KeyError(name)

    @property
    def table_names(self) -> list[str]:
        return [t.name for t in self.tables]

    def label(self, table: str) -> str:
        return self.table(table).label

    def one_to_many(self) -> tuple[Relationship, ...]:
        return tuple(r for r in self.relationships if r.cardinality == "1:M")


def _c(name: str, dtype: T.DataType, max_len: int | None = None) -> Column:
    return Column(name, dtype, max_len)


S, L, I, D, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DateType(), T.TimestampNTZType()
AMT = T.DecimalType(18, 2)

# Declared schemas of the insurer's extracts: column, type and VARCHAR/STRING/CHAR length.
INSURANCE_TABLES = (
    TableSpec("party", "Party", (
        _c("party_sk", L), _c("enterprise_customer_id", S, 100), _c("party_bk", S, 100),
        _c("party_name", S, 255), _c("first_name", S, 100), _c("last_name", S, 100),
        _c("date_of_birth", D), _c("email_address", S, 255), _c("phone_number", S, 50),
        _c("party_status_cd", S, 20), _c("party_type_cd", S, 20), _c("preferred_language_cd", S, 10),
        _c("effective_dtm", TS), _c("expiry_dtm", TS), _c("current_ind", S, 1),
        _c("created_dtm", TS), _c("updated_dtm", TS))),
    TableSpec("policies", "Policy", (
        _c("policy_sk", L), _c("enterprise_policy_id", S, 100), _c("policy_bk", S, 100),
        _c("party_sk", L), _c("product_sk", L), _c("property_sk", L), _c("policy_number", S, 100),
        _c("policy_type_cd", S, 50), _c("policy_status_cd", S, 20), _c("policy_start_dt", D),
        _c("policy_end_dt", D), _c("annual_premium_amt", AMT), _c("effective_dtm", TS),
        _c("expiry_dtm", TS), _c("current_ind", S, 1))),
    TableSpec("product", "Product", (
        _c("product_sk", L), _c("enterprise_product_id", S, 100), _c("product_bk", S, 100),
        _c("product_code", S, 50), _c("product_name", S, 255), _c("product_category_cd", S, 50),
        _c("lob_cd", S, 50), _c("active_ind", S, 1), _c("effective_dt", D))),
    TableSpec("coverage", "Coverage", (
        _c("coverage_sk", L), _c("policy_sk", L), _c("coverage_code", S, 50),
        _c("coverage_name", S, 255), _c("coverage_type_cd", S, 50), _c("coverage_limit_amt", AMT),
        _c("deductible_amt", AMT), _c("effective_dt", D), _c("expiration_dt", D))),
    TableSpec("service_request", "ServiceRequest", (
        _c("service_request_sk", L), _c("party_sk", L), _c("policy_sk", L),
        _c("request_number", S, 100), _c("request_type_cd", S, 50), _c("request_status_cd", S, 20),
        _c("opened_dtm", TS), _c("closed_dtm", TS), _c("resolution_hrs", I))),
    TableSpec("fact_claim", "FactClaim", (
        _c("claim_sk", L), _c("enterprise_claim_id", S, 100), _c("policy_sk", L), _c("party_sk", L),
        _c("claim_number", S, 100), _c("claim_type_cd", S, 50), _c("claim_status_cd", S, 20),
        _c("loss_dt", D), _c("reported_dt", D), _c("closed_dt", D), _c("claimed_amt", AMT),
        _c("approved_amt", AMT), _c("settlement_amt", AMT), _c("fraud_ind", S, 1))),
    TableSpec("claim_payment", "ClaimPayment", (
        _c("payment_sk", L), _c("claim_sk", L), _c("payment_number", S, 100), _c("payment_amt", AMT),
        _c("payment_dt", D), _c("payment_status_cd", S, 20), _c("payment_type_cd", S, 20))),
    TableSpec("call_types", "CallType", (
        _c("call_type_sk", I), _c("call_type_cd", S, 32), _c("call_type_name", S, 255),
        _c("call_category_cd", I), _c("active_ind", I))),
    TableSpec("agents", "Agent", (
        _c("agent_sk", L), _c("agent_id", S, 100), _c("agent_name", S, 255), _c("team_name", S, 100),
        _c("manager_name", S, 255), _c("agent_status_cd", S, 20), _c("region_cd", S, 50))),
    TableSpec("route_call_details", "RouteCallDetail", (
        _c("route_call_sk", L), _c("contact_id", S, 100), _c("customer_sk", L), _c("call_type_sk", L),
        _c("routing_queue_cd", S, 100), _c("routing_profile_cd", S, 100), _c("channel_cd", S, 20),
        _c("call_start_dtm", TS), _c("call_end_dtm", TS), _c("total_duration_sec", I),
        _c("transfer_ind", S, 1))),
    TableSpec("terminate_calls", "TerminationCallDetail", (
        _c("termination_call_sk", L), _c("route_call_sk", L), _c("contact_id", S),
        _c("termination_reason_cd", S), _c("disconnect_party_cd", S), _c("call_outcome_cd", S),
        _c("termination_dtm", TS))),
    TableSpec("agent_event_details", "AgentEventDetail", (
        _c("agent_event_sk", L), _c("contact_id", S), _c("agent_sk", L), _c("route_call_sk", L),
        _c("event_type_cd", S), _c("event_start_dtm", TS), _c("event_end_dtm", TS),
        _c("event_duration_sec", I))),
)

# Relationship rules: edge type, parent table, child table, child column, cardinality.
INSURANCE_RELATIONSHIPS = (
    Relationship("OWNS", "party", "policies", "party_sk"),
    Relationship("PRODUCT_FOR", "product", "policies", "product_sk"),
    Relationship("HAS_COVERAGE", "policies", "coverage", "policy_sk"),
    Relationship("RAISES", "party", "service_request", "party_sk"),
    Relationship("GENERATES_CLAIM", "policies", "fact_claim", "policy_sk"),
    Relationship("HAS_PAYMENT", "fact_claim", "claim_payment", "claim_sk"),
    Relationship("MAKES_CONTACT", "party", "route_call_details", "customer_sk"),
    Relationship("CLASSIFIES", "call_types", "route_call_details", "call_type_sk"),
    Relationship("HAS_AGENT_EVENT", "route_call_details", "agent_event_details", "route_call_sk"),
    Relationship("PERFORMS", "agents", "agent_event_details", "agent_sk"),
    Relationship("HAS_TERMINATION", "route_call_details", "terminate_calls", "route_call_sk", "1:1"),
)

# Documented foreign keys present in the extracts (child table, column, parent table).
INSURANCE_FOREIGN_KEYS = (
    ForeignKey("policies", "party_sk", "party"),
    ForeignKey("service_request", "party_sk", "party"),
    ForeignKey("fact_claim", "party_sk", "party"),
    ForeignKey("route_call_details", "customer_sk", "party"),
    ForeignKey("policies", "product_sk", "product"),
    ForeignKey("policies", "property_sk", "property"),
    ForeignKey("coverage", "policy_sk", "policies"),
    ForeignKey("service_request", "policy_sk", "policies"),
    ForeignKey("fact_claim", "policy_sk", "policies"),
    ForeignKey("claim_payment", "claim_sk", "fact_claim"),
    ForeignKey("route_call_details", "call_type_sk", "call_types"),
    ForeignKey("terminate_calls", "route_call_sk", "route_call_details"),
    ForeignKey("agent_event_details", "route_call_sk", "route_call_details"),
    ForeignKey("agent_event_details", "agent_sk", "agents"),
)

# Key-integrity rule ids per table (ENG_DQ_REF01 to REF14; REF03 repeats REF02, REF08 has no table).
INSURANCE_KEY_RULES = {
    "party": ("ENG_DQ_REF01",),
    "policies": ("ENG_DQ_REF02", "ENG_DQ_REF03"),
    "product": ("ENG_DQ_REF04",),
    "coverage": ("ENG_DQ_REF05",),
    "call_types": ("ENG_DQ_REF06",),
    "service_request": ("ENG_DQ_REF07",),
    "fact_claim": ("ENG_DQ_REF09",),
    "claim_payment": ("ENG_DQ_REF10",),
    "agents": ("ENG_DQ_REF11",),
    "agent_event_details": ("ENG_DQ_REF12",),
    "route_call_details": ("ENG_DQ_REF13",),
    "terminate_calls": ("ENG_DQ_REF14",),
}

INSURANCE = Model(INSURANCE_TABLES, INSURANCE_RELATIONSHIPS, INSURANCE_FOREIGN_KEYS, INSURANCE_KEY_RULES)

# The same model with the facts that service requests generate.
SERVICE_EVENTS = TableSpec("fact_service_request", "ServiceEvent", (
    _c("service_fact_sk", L), _c("date_sk", L), _c("party_sk", L), _c("policy_sk", L), _c("service_request_sk", L),
    _c("resolution_hrs", I), _c("request_count", I)))
INSURANCE_WITH_EVENTS = Model(
    (*INSURANCE_TABLES, SERVICE_EVENTS),
    (*INSURANCE_RELATIONSHIPS, Relationship("GENERATES_EVENT", "service_request", "fact_service_request", "service_request_sk")))

# The virtual IVR agent, which handles many calls in parallel.
IVR_AGENT_SK = 7000001
