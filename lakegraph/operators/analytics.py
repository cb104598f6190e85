"""Analytical operators on the insurer's data: customers, claims, calls and agents.

Every "per key" reduction below is written as an aggregate (partial aggregation map-side),
so a key carrying a third of all rows is folded in parallel. Interval and similarity
searches never pair all rows of a group: candidates come from time buckets or from
prefix-filtered shingle joins, then are checked exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakegraph.functions import epoch_micros, norm_code, parse_amount, parse_date

WEEK_SECONDS = 7 * 24 * 3600


def _micros(c: str | Column) -> Column:
    return epoch_micros(c)


def whole_seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded down."""
    return F.floor((_micros(later) - _micros(earlier)) / F.lit(1_000_000)).cast("bigint")


# ---------------------------------------------------------------- customers


def party_360(party: DataFrame, policies: DataFrame, claims: DataFrame, requests: DataFrame, calls: DataFrame) -> DataFrame:
    """Per party business key: versions and distinct policies, claims, requests and calls over all its keys."""
    keys = party.select("party_bk", "party_sk").where(F.col("party_bk").isNotNull()).distinct()
    bks = keys.select("party_bk").distinct()
    versions = keys.where(F.col("party_sk").isNotNull()).groupBy("party_bk").agg(
        F.count(F.lit(1)).cast("int").alias("versions"))

    def per_bk(df: DataFrame, ref: str, item: str, out: str) -> DataFrame:
        pairs = df.select(F.col(ref).alias("party_sk"), F.col(item).alias("item")).where(
            F.col("party_sk").isNotNull() & F.col("item").isNotNull()).distinct()
        return (pairs.join(keys.where(F.col("party_sk").isNotNull()), "party_sk")
                .select("party_bk", "item").distinct()
                .groupBy("party_bk").agg(F.count(F.lit(1)).cast("bigint").alias(out)))

    parts = [per_bk(policies, "party_sk", "policy_sk", "policies"), per_bk(claims, "party_sk", "claim_sk", "claims"),
             per_bk(requests, "party_sk", "service_request_sk", "service_requests"),
             per_bk(calls, "customer_sk", "route_call_sk", "calls")]
    out = bks.join(versions, "party_bk", "left")
    for p in parts:
        out = out.join(p, "party_bk", "left")
    zero = F.lit(0).cast("bigint")
    return out.select("party_bk", F.coalesce("versions", F.lit(0)).cast("int").alias("versions"),
                      *[F.coalesce(c, zero).alias(c) for c in ("policies", "claims", "service_requests", "calls")])


def shared_emails(party: DataFrame) -> DataFrame:
    """Normalised emails (trimmed, lower-cased, containing '@') used by two or more party business keys."""
    e = party.select(F.lower(F.trim("email_address")).alias("email"), "party_bk").where(
        F.col("email").contains("@") & F.col("party_bk").isNotNull()).distinct()
    return (e.groupBy("email").agg(F.sort_array(F.collect_list("party_bk")).alias("party_bks"))
            .withColumn("parties", F.size("party_bks").cast("int")).where(F.col("parties") >= 2))


def contact_links(party: DataFrame) -> DataFrame:
    """(party_bk, contact) pairs: normalised emails and the last ten digits of phone numbers."""
    email = F.lower(F.trim("email_address"))
    digits = F.regexp_replace("phone_number", "[^0-9]", "")
    phone = F.when(F.length(digits) >= 10, F.substring(digits, -10, 10))
    p = party.where(F.col("party_bk").isNotNull())
    emails = p.select("party_bk", F.concat(F.lit("e:"), email).alias("contact")).where(email.contains("@"))
    phones = p.select("party_bk", F.concat(F.lit("p:"), phone).alias("contact")).where(phone.isNotNull())
    return emails.unionByName(phones).distinct()


# ---------------------------------------------------------------- claims


def claim_payment_balance(claims: DataFrame, payments: DataFrame) -> DataFrame:
    """Paid amount per claim against its settlement; void payments excluded, reversals subtract."""
    settle = claims.where(F.col("claim_sk").isNotNull()).groupBy("claim_sk").agg(
        F.count(F.lit(1)).alias("_n"), F.count("settlement_amt").alias("_nn"),
        F.min("settlement_amt").alias("_lo"), F.max("settlement_amt").alias("_hi"))
    settle = settle.select("claim_sk", F.when(
        (F.col("_n") == F.col("_nn")) & (F.col("_lo") == F.col("_hi")), parse_amount("_lo")).alias("settlement_amt"))
    per_payment = payments.where(F.col("claim_sk").isNotNull() & F.col("payment_sk").isNotNull()).groupBy(
        "claim_sk", "payment_sk").agg(
        F.max("payment_amt").alias("amt"),
        F.max(F.coalesce((norm_code("payment_status_cd") == "VOID").cast("int"), F.lit(0))).alias("void"))
    paid = per_payment.where(F.col("void") == 0).groupBy("claim_sk").agg(
        F.sum("amt").alias("paid"), F.count(F.lit(1)).cast("bigint").alias("payments"))
    j = settle.join(paid, "claim_sk", "left")
    paid_amt = F.coalesce(F.col("paid"), F.lit(0)).cast("decimal(38,2)")
    return j.select("claim_sk", "settlement_amt", paid_amt.alias("paid_amt"),
                    F.coalesce("payments", F.lit(0).cast("bigint")).alias("payments"),
                    (paid_amt - F.col("settlement_amt")).cast("decimal(38,2)").alias("balance"))


def claim_date_sanity(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """(claim, issue): loss outside a policy period of its policy, or report before loss."""
    c = claims.select("claim_sk", "policy_sk", parse_date("loss_dt").alias("loss"),
                      parse_date("reported_dt").alias("reported")).where(F.col("loss").isNotNull())
    periods = policies.select("policy_sk", "policy_start_dt", "policy_end_dt").where(
        F.col("policy_sk").isNotNull()).distinct()
    j = c.join(periods, "policy_sk")
    policy_issues = j.select("claim_sk", F.explode(F.array(
        F.when(F.col("loss") < F.col("policy_start_dt"), F.lit("loss_before_start")),
        F.when(F.col("loss") > F.col("policy_end_dt"), F.lit("loss_after_end")))).alias("issue"))
    report = c.where(F.col("reported") < F.col("loss")).select("claim_sk", F.lit("reported_before_loss").alias("issue"))
    return policy_issues.where(F.col("issue").isNotNull()).unionByName(report).distinct()


def product_loss_ratio(policies: DataFrame, product: DataFrame, claims: DataFrame) -> DataFrame:
    """Premium of current policies, settled claims and their ratio per line of business."""
    current = policies.where(F.trim("current_ind") == "Y").where(F.col("policy_sk").isNotNull()).groupBy(
        "policy_sk").agg(F.max("annual_premium_amt").alias("premium"), F.min("product_sk").alias("product_sk"))
    lob = product.where(F.col("product_sk").isNotNull()).groupBy("product_sk").agg(F.min("lob_cd").alias("lob_cd"))
    pol = current.join(lob, "product_sk", "left").select(
        "policy_sk", "premium", F.coalesce("lob_cd", F.lit("UNKNOWN")).alias("lob_cd"))
    settled = claims.where(F.col("claim_sk").isNotNull()).groupBy("claim_sk").agg(
        F.max(parse_amount("settlement_amt")).alias("settled"))
    named = (claims.select("claim_sk", "policy_sk").where(F.col("claim_sk").isNotNull()).distinct()
             .join(pol.select("policy_sk", "lob_cd"), "policy_sk"))
    claim_lob = (named.groupBy("claim_sk").agg(F.min_by("lob_cd", "policy_sk").alias("lob_cd"))  # its smallest policy's
                 .join(settled, "claim_sk", "left"))
    per_claims = claim_lob.groupBy("lob_cd").agg(
        F.count(F.lit(1)).cast("bigint").alias("claims"), F.sum(F.coalesce("settled", F.lit(0))).alias("settled"))
    per_pol = pol.groupBy("lob_cd").agg(F.count(F.lit(1)).cast("bigint").alias("policies"),
                                        F.sum("premium").cast("double").alias("premium"))
    j = per_pol.join(per_claims, "lob_cd", "full")
    settled_d = F.coalesce(F.col("settled"), F.lit(0)).cast("double")
    return j.select("lob_cd", F.coalesce("policies", F.lit(0).cast("bigint")).alias("policies"), "premium",
                    F.coalesce("claims", F.lit(0).cast("bigint")).alias("claims"), settled_d.alias("settled"),
                    F.when(F.col("premium") != 0, settled_d / F.col("premium")).alias("loss_ratio"))


# ---------------------------------------------------------------- calls


def call_termination_consistency(calls: DataFrame, terms: DataFrame) -> DataFrame:
    """Calls without exactly one termination, with a foreign contact id, or terminated before they started."""
    c = calls.where(F.col("route_call_sk").isNotNull())
    call_keys = c.groupBy("route_call_sk").agg(F.min("call_start_dtm").alias("first_start"))
    call_contacts = c.select("route_call_sk", F.lower(F.trim("contact_id")).alias("cid")).distinct()
    t = terms.where(F.col("route_call_sk").isNotNull())
    n_terms = (t.where(F.col("termination_call_sk").isNotNull()).select("route_call_sk", "termination_call_sk")
               .distinct().groupBy("route_call_sk").agg(F.count(F.lit(1)).alias("terminations")))
    mismatch = (t.select("route_call_sk", F.lower(F.trim("contact_id")).alias("cid")).distinct()
                .join(call_contacts, ["route_call_sk", "cid"], "left_anti")
                .select("route_call_sk").distinct().withColumn("contact_mismatch", F.lit(True)))
    early = (t.select("route_call_sk", "termination_dtm").join(call_keys, "route_call_sk")
             .where(F.col("termination_dtm") < F.col("first_start")).select("route_call_sk").distinct()
             .withColumn("early_termination", F.lit(True)))
    out = (call_keys.select("route_call_sk").join(n_terms, "route_call_sk", "left")
           .join(mismatch, "route_call_sk", "left").join(early, "route_call_sk", "left")
           .select("route_call_sk", F.coalesce("terminations", F.lit(0)).cast("int").alias("terminations"),
                   F.coalesce("contact_mismatch", F.lit(False)).alias("contact_mismatch"),
                   F.coalesce("early_termination", F.lit(False)).alias("early_termination")))
    return out.where((F.col("terminations") != 1) | F.col("contact_mismatch") | F.col("early_termination"))


def distinct_calls(calls: DataFrame) -> DataFrame:
    """One row per call key with a customer: smallest customer_sk and earliest start."""
    return calls.where(F.col("route_call_sk").isNotNull() & F.col("customer_sk").isNotNull()).groupBy(
        "route_call_sk").agg(F.min("customer_sk").alias("customer_sk"), F.min("call_start_dtm").alias("start"))


def repeat_callers(calls: DataFrame, within_seconds: int = WEEK_SECONDS) -> DataFrame:
    """Calls placed within ``within_seconds`` after the same customer's previous call.

    The previous call is the latest strictly earlier one (equal starts: larger key). Calls
    are bucketed by ``within_seconds``; each call is also offered to the next bucket, so a
    previous call close enough is always in the same window partition, and a prolific
    customer's history is split across buckets instead of one partition.
    """
    c = distinct_calls(calls).where(F.col("start").isNotNull()).withColumn("t", _micros("start"))
    c = c.withColumn("b", F.floor(F.col("t") / F.lit(within_seconds * 1_000_000)))
    targets = c.select("customer_sk", "b", "t", "route_call_sk", "start", F.lit(True).alias("target"))
    offered = c.select("customer_sk", (F.col("b") + 1).alias("b"), "t", "route_call_sk", "start",
                       F.lit(False).alias("target"))
    w = Window.partitionBy("customer_sk", "b").orderBy("t").rangeBetween(Window.unboundedPreceding, -1)
    prev = F.max(F.struct("t", "route_call_sk", "start")).over(w)
    x = targets.unionByName(offered).withColumn("prev", prev).where(
        F.col("target") & (F.col("t") - F.col("prev.t") <= within_seconds * 1_000_000))
    gap = whole_seconds_between("start", F.col("prev.start"))
    return x.select("route_call_sk", "customer_sk", F.col("prev.route_call_sk").alias("prev_route_call_sk"),
                    gap.alias("gap_sec"))


def top_callers(calls: DataFrame, n: int = 20) -> DataFrame:
    """The n customers with the most distinct calls (ties: smaller customer key)."""
    per = (calls.where(F.col("customer_sk").isNotNull() & F.col("route_call_sk").isNotNull())
           .select("customer_sk", "route_call_sk").distinct()
           .groupBy("customer_sk").agg(F.count(F.lit(1)).cast("bigint").alias("calls")))
    top = per.orderBy(F.desc("calls"), "customer_sk").limit(n)
    return top.select(F.row_number().over(Window.orderBy(F.desc("calls"), "customer_sk")).cast("int").alias("rank"),
                      "customer_sk", "calls")


def duration_quantiles(calls: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per routing queue: calls and approximate 50th, 90th and 99th percentile duration (rank error 1/accuracy)."""
    c = calls.where(F.col("route_call_sk").isNotNull() & F.col("total_duration_sec").isNotNull()).groupBy(
        "route_call_sk").agg(F.max("total_duration_sec").alias("d"), F.min("routing_queue_cd").alias("q"))
    qs = F.percentile_approx("d", [0.5, 0.9, 0.99], accuracy)
    return c.groupBy(F.col("q").alias("routing_queue_cd")).agg(
        F.count(F.lit(1)).cast("bigint").alias("calls"), qs.alias("p")).select(
        "routing_queue_cd", "calls", *[F.col("p")[i].cast("double").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


# ---------------------------------------------------------------- agents


def agent_handle_time(agents: DataFrame, events: DataFrame) -> DataFrame:
    """Per agent: events, calls, total and average handle seconds."""
    ev = events.where(F.col("agent_event_sk").isNotNull()).groupBy("agent_event_sk").agg(
        F.min("agent_sk").alias("agent_sk"), F.min("route_call_sk").alias("route_call_sk"),
        F.max("event_duration_sec").alias("dur"),
        F.max((norm_code("event_type_cd") == "HANDLE").cast("int")).alias("handle"))
    per = ev.groupBy("agent_sk").agg(
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.coalesce(F.sum(F.when(F.col("handle") == 1, F.col("dur"))), F.lit(0)).cast("bigint").alias("handle_sec"),
        F.count(F.when(F.col("handle") == 1, F.col("dur"))).alias("handled"))
    calls = (ev.where(F.col("route_call_sk").isNotNull()).select("agent_sk", "route_call_sk").distinct()
             .groupBy("agent_sk").agg(F.count(F.lit(1)).cast("bigint").alias("calls")))
    zero = F.lit(0).cast("bigint")
    return (agents.select("agent_sk", "agent_name").join(per, "agent_sk", "left").join(calls, "agent_sk", "left")
            .select("agent_sk", "agent_name", F.coalesce("events", zero).alias("events"),
                    F.coalesce("calls", zero).alias("calls"), F.coalesce("handle_sec", zero).alias("handle_sec"),
                    F.when(F.col("handled") > 0, F.col("handle_sec") / F.col("handled")).cast("double")
                    .alias("avg_handle_sec")))


def overlapping_events(events: DataFrame, exclude_agent: int, bucket_seconds: int = 3600) -> DataFrame:
    """Pairs of one agent's handling events whose [start, end) intervals overlap.

    Each interval is placed in every time bucket it covers; pairs are formed only within
    (agent, bucket) and kept only in the bucket of the later start, so each overlapping
    pair is produced once and non-overlapping history is never paired.
    """
    ev = (events.where(F.col("agent_event_sk").isNotNull() & F.col("agent_sk").isNotNull()
                       & (F.col("agent_sk") != exclude_agent) & (norm_code("event_type_cd") == "HANDLE")
                       & F.col("event_start_dtm").isNotNull() & F.col("event_end_dtm").isNotNull())
          .groupBy("agent_event_sk").agg(F.min("agent_sk").alias("agent_sk"), F.min("event_start_dtm").alias("s"),
                                          F.max("event_end_dtm").alias("e"))
          .where(F.col("e") > F.col("s")))
    size = F.lit(bucket_seconds * 1_000_000)
    ev = ev.withColumn("bs", F.floor(_micros("s") / size)).withColumn("be", F.floor((_micros("e") - 1) / size))
    placed = ev.withColumn("b", F.explode(F.sequence("bs", "be")))
    a = placed.select(*[F.col(c).alias(f"a_{c}") for c in ("agent_event_sk", "agent_sk", "s", "e", "b")])
    b = placed.select(*[F.col(c).alias(f"b_{c}") for c in ("agent_event_sk", "agent_sk", "s", "e", "b")])
    j = a.join(b, (F.col("a_agent_sk") == F.col("b_agent_sk")) & (F.col("a_b") == F.col("b_b"))
               & (F.col("a_agent_event_sk") < F.col("b_agent_event_sk")))
    later = F.greatest("a_s", "b_s")
    j = j.where((F.col("a_s") < F.col("b_e")) & (F.col("b_s") < F.col("a_e"))
                & (F.floor(_micros(later) / size) == F.col("a_b")))
    return j.select(F.col("a_agent_sk").alias("agent_sk"), F.col("a_agent_event_sk").alias("event_a"),
                    F.col("b_agent_event_sk").alias("event_b"),
                    whole_seconds_between(F.least("a_e", "b_e"), later).alias("overlap_sec"))


# ---------------------------------------------------------------- service requests


def request_resolution(requests: DataFrame) -> DataFrame:
    """Per request type: volume, open, lower-median resolution hours and share resolved within 48 hours."""
    r = requests.where(F.col("service_request_sk").isNotNull())
    rank = F.struct(F.col("closed_dtm").isNull().alias("no_close"), (-_micros("closed_dtm")).alias("neg_close"),
                    F.col("request_status_cd").alias("status"), F.col("request_type_cd").alias("type"),
                    F.col("resolution_hrs").alias("hrs"), F.col("closed_dtm").alias("closed"))
    best = r.groupBy("service_request_sk").agg(F.min(rank).alias("x")).select(
        norm_code("x.type").alias("request_type"), F.col("x.closed").alias("closed"), F.col("x.hrs").alias("hrs"))
    return best.groupBy("request_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("requests"),
        F.count_if(F.col("closed").isNull()).cast("bigint").alias("open"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY hrs)").cast("int").alias("median_hrs"),
        F.try_divide(F.count_if(F.col("hrs") <= 48), F.count("hrs")).cast("double").alias("within_48h"))


# ---------------------------------------------------------------- near-duplicate names


def shingles(name: Column, k: int = 3) -> Column:
    """Distinct k-character substrings of a trimmed, lower-cased name; a shorter name is its own set."""
    n = F.lower(F.trim(name))
    grams = F.transform(F.sequence(F.lit(1), F.length(n) - (k - 1)), lambda i: F.substring(n, i, k))
    return F.when(F.length(n) < k, F.array(n)).otherwise(F.array_distinct(grams))


def jaccard(a: Column, b: Column) -> Column:
    inter = F.size(F.array_intersect(a, b))
    return inter / (F.size(a) + F.size(b) - inter)


def near_duplicate_pairs(party: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Party business keys with the same birth date and name shingle Jaccard similarity >= threshold.

    Exact, without pairing every row of a birth date: by prefix filtering, two sets with
    Jaccard >= t share a token among the first |s| - ceil(t·|s|) + 1 tokens of each, in
    one global token order (rarest first). Candidates join on (birth date, prefix token);
    each is then scored exactly.
    """
    p = (party.where((norm_code("party_type_cd") == "IND") & F.col("date_of_birth").isNotNull()
                     & F.col("party_bk").isNotNull() & F.col("party_name").isNotNull())
         .select("party_bk", "date_of_birth", shingles(F.col("party_name")).alias("sh")).distinct())
    freq = p.select(F.explode("sh").alias("tok")).groupBy("tok").agg(F.count(F.lit(1)).alias("df"))
    toks = p.select("party_bk", "date_of_birth", "sh", F.explode("sh").alias("tok")).join(freq, "tok")
    ranked = toks.groupBy("party_bk", "date_of_birth", "sh").agg(
        F.array_sort(F.collect_list(F.struct("df", "tok"))).alias("ordered"))
    plen = F.size("sh") - F.ceil(F.size("sh") * F.lit(threshold)).cast("int") + 1
    pref = ranked.select("party_bk", "date_of_birth", "sh",
                         F.explode(F.slice(F.col("ordered"), 1, plen)).alias("t")).select(
        "party_bk", "date_of_birth", "sh", F.col("t.tok").alias("tok"))
    a = pref.select(*[F.col(c).alias(f"a_{c}") for c in pref.columns])
    b = pref.select(*[F.col(c).alias(f"b_{c}") for c in pref.columns])
    cand = a.join(b, (F.col("a_date_of_birth") == F.col("b_date_of_birth")) & (F.col("a_tok") == F.col("b_tok"))
                  & (F.col("a_party_bk") < F.col("b_party_bk")))
    scored = cand.select(F.col("a_party_bk").alias("party_bk_a"), F.col("b_party_bk").alias("party_bk_b"),
                         jaccard(F.col("a_sh"), F.col("b_sh")).cast("double").alias("similarity")).distinct()
    return scored.groupBy("party_bk_a", "party_bk_b").agg(F.max("similarity").alias("similarity")).where(
        F.col("similarity") >= threshold)


# ---------------------------------------------------------------- reserving and service facts


def _quarter_number(d: str | Column) -> Column:
    return F.year(d) * 4 + F.quarter(d) - 1


def development_triangle(claims: DataFrame, payments: DataFrame) -> DataFrame:
    """Payments per accident quarter of the claims and quarters since, up to the quarter of the latest payment.

    A claim belongs to the quarter of its earliest real loss date; claims without one are left
    out. Payments count once; void ones, and those without a counted claim or a date, do not.
    They are summed per claim and quarter before the join, so a claim with very many stays small.
    """
    claim = (claims.where(F.col("claim_sk").isNotNull()).groupBy("claim_sk")
             .agg(_quarter_number(F.min(parse_date("loss_dt"))).alias("accident")).where(F.col("accident").isNotNull()))
    paid = (payments.where(F.col("payment_sk").isNotNull()).groupBy("payment_sk")
            .agg(F.min("claim_sk").alias("claim_sk"), _quarter_number(F.min("payment_dt")).alias("quarter"),
                 F.coalesce(F.max("payment_amt"), F.lit(0)).alias("amount"),
                 F.max(F.coalesce(norm_code("payment_status_cd") == "VOID", F.lit(False))).alias("void"))
            .where("NOT void AND quarter IS NOT NULL")
            .groupBy("claim_sk", "quarter").agg(F.sum("amount").alias("amount")))
    cells = (claim.join(paid, "claim_sk").groupBy("accident", "quarter")
             .agg(F.sum("amount").cast("decimal(38,2)").alias("paid")))
    latest = cells.agg(F.max("quarter").alias("latest"))  # one row
    dev = F.greatest(F.col("quarter") - F.col("accident"), F.lit(0)).alias("dev_quarter")
    cells = cells.groupBy("accident", dev).agg(F.sum("paid").cast("decimal(38,2)").alias("paid"))
    span = F.sequence(F.lit(0), F.greatest(F.col("latest") - F.col("accident"), F.lit(0)))
    rows = (claim.groupBy("accident").agg(F.count(F.lit(1)).alias("claims"))
            .withColumn("latest", latest.scalar()).select("accident", "claims", F.explode(span).alias("dev_quarter")))
    so_far = Window.partitionBy("accident").orderBy("dev_quarter").rowsBetween(Window.unboundedPreceding, 0)
    nothing = F.lit(0).cast("decimal(38,2)")
    return (rows.join(cells, ["accident", "dev_quarter"], "left").withColumn("paid", F.coalesce("paid", nothing))
            .select(F.make_date(F.floor(F.col("accident") / 4).cast("int"), F.col("accident") % 4 * 3 + 1, F.lit(1))
                    .alias("accident_quarter"), "dev_quarter", "claims", "paid",
                    F.sum("paid").over(so_far).cast("decimal(38,2)").alias("cumulative_paid")))


def service_fact_issues(requests: DataFrame, facts: DataFrame) -> DataFrame:
    """What is wrong with the facts that count each service request: unknown or uncounted requests, other values.

    Both tables become (request, field, value) rows, folded first by value and then by request, so
    neither a join nor a list of a request's rows is needed. Rows without a request key are left out.
    """
    fields = {"party": "party_sk", "policy": "policy_sk", "hours": "resolution_hrs"}

    def values(df: DataFrame, known: bool, more: list[Column]) -> DataFrame:
        entries = [F.struct(F.lit(f).alias("field"), F.col(c).cast("bigint").alias("value"), F.lit(0).alias("count"))
                   for f, c in fields.items()]
        return (df.where(F.col("service_request_sk").isNotNull())
                .select("service_request_sk", F.lit(known).alias("known"), F.inline(F.array(*entries, *more))))

    fact = F.struct(F.lit("fact").alias("field"), F.col("service_fact_sk").alias("value"),
                    F.coalesce("request_count", F.lit(0)).alias("count"))
    folded = (values(requests, True, []).unionByName(values(facts, False, [fact]))
              .groupBy("service_request_sk", "field", "value")
              .agg(F.max("known").alias("known"), F.max("count").alias("count")))
    is_fact = (F.col("field") == "fact") & F.col("value").isNotNull()

    def differs(field: str) -> Column:
        here = (F.col("field") == field) & F.col("value").isNotNull()
        return F.coalesce(F.max(here & F.col("known")) & F.max(here & ~F.col("known")), F.lit(False))

    per = folded.groupBy("service_request_sk").agg(
        F.count_if(is_fact).alias("facts"), F.sum(F.when(is_fact, F.col("count")).otherwise(0)).alias("counted"),
        (~F.max("known")).alias("unknown_request"), *[differs(f).alias(f) for f in fields])
    found = {"unknown_request": F.col("unknown_request"), "no_fact": F.col("facts") == 0,
             "count": (F.col("facts") > 0) & (F.col("counted") != 1), **{f: F.col(f) for f in fields}}
    return per.select("service_request_sk", "facts", "counted",
                      F.array_compact(F.array(*[F.when(c, F.lit(i)) for i, c in found.items()])).alias("issues"))
