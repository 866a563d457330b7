"""Document compliance of a care provider's clients.

Inputs: ``event_log`` (documents completed for clients, with definition and
program names folded in), ``people`` (clients and staff; ``staff_id`` is set
for staff) and ``client_roster`` (program enrolments).

``document_history`` types, names and ranks every document once.  Each
document type then gets a status per in-scope enrolment from an ordered
ladder of tests, first match wins.  The ladders are data (lists of
(condition, label)) turned into one ``when`` chain, so every status stays a
built-in expression.  Status rows of all types share one long layout, from
which the published report, the status counts and the overdue work list
are built.

Ties: documents of a type tied on the newest date are all kept (one status
row each).  The published report keeps one row per enrolment and an array
of the tied document statuses per type, instead of multiplying the ties of
eleven types into every combination.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import OPEN_END, as_date, calendar_months, default_expiry, lookback_bound
from ..functions.text import short_name
from ..operators.numbering import newest_first_ranks
from ..operators.relational import union_by_position
from ..session import checkpoint_root, scratch_path
from ..sources.jdbc import read_sliced_evenly
from ..sources.tables import read_table
from ..sources.versions import publish

DEFAULT_AS_OF = _dt.date(2021, 7, 1)
NO_DATA = "NO DATA"

# Programs the compliance report covers.
IN_SCOPE_PROGRAMS = ("Home Support", "Home Support (Self-Directed)", "Day Program", "Care Residence",
                     "Work Readiness", "Shared Living - Staffed", "Shared Living - Assisted")
# Document definitions that are not compliance documents.
EXCLUDED_EVENTS = ("Progress Note", "Incident Report")
LEGACY_SUFFIX = " (legacy form)"

# Programs exempt from the care plan and from money-management plans.
CARE_PLAN_EXEMPT = ("Home Support", "Home Support (Self-Directed)", "Day Program", "Care Residence")
FUNDS_EXEMPT = ("Home Support", "Home Support (Self-Directed)", "Day Program")
FUNDS_EVENTS = ("Funds Assessment", "Funds Plan", "Funds Review")

# Program-specific plans: family, its document definitions and the program prefix it applies to.
PROGRAM_PLANS = [
    ("Work Readiness", ("Work Readiness Plan", "Work Readiness Review"), "Work Readiness"),
    ("Residence", ("Residence Plan", "Residence Plan (legacy form)"), "Care Residence"),
    ("Shared Living", ("Shared Living Plan", "Shared Living Review"), "Shared Living"),
    ("Home Support", ("Home Support Plan", "Home Support Review"), "Home Support"),
    ("Day Program", ("Day Program Plan", "Day Program Review"), "Day Program"),
]
PRESENCE_DOCUMENTS = ("Determination Notice", "Intake Packet")

ROSTER_COLUMNS = ["client_people_id", "child", "cin", "program", "region", "facility", "age",
                  "program_start", "program_end"]
ENROLMENT = ["client_people_id", "program", "program_start", "program_end"]
STATUS_COLUMNS = ENROLMENT + ["status", "last_date", "expiration", "approved_by", "approved_date", "staff"]


def _open_end() -> Column:
    return F.lit(OPEN_END)


def ladder(rules: list[tuple[Column, str]], otherwise: str) -> Column:
    """First matching rule's label, else ``otherwise``."""
    expr = None
    for cond, label in rules:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(otherwise))


# ---------------------------------------------------------------- inputs

def roster_in_scope(roster: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """In-scope enrolments: seven programs, open or ended after the lookback bound."""
    bound = lookback_bound(as_of, 12)
    kept = (roster.select(*ROSTER_COLUMNS)
                  .where(F.col("program").isin(*IN_SCOPE_PROGRAMS) & (F.col("program_end") >= F.lit(bound)))
                  .distinct())
    return kept.withColumn("discharged", F.col("program_end") != _open_end())


def _with_key(enrolments: DataFrame) -> DataFrame:
    """Add ``_ek``, a hash of all roster columns identifying one enrolment row."""
    return enrolments.withColumn("_ek", F.xxhash64(*ROSTER_COLUMNS))


def staff_names(people: DataFrame) -> DataFrame:
    """(staff_id, name) with the short 'Last, First' name, one row per staff id."""
    return (people.where(F.col("staff_id").isNotNull())
                  .groupBy("staff_id").agg(F.min(short_name("last_name", "first_name", NO_DATA)).alias("name")))


def family_of(event_name: Column | str) -> Column:
    """Document family: the definition name without a trailing legacy-form marker."""
    e = F.col(event_name) if isinstance(event_name, str) else event_name
    return F.regexp_replace(e, r" \(legacy form\)$", "")


def typed_documents(events: DataFrame, people: DataFrame) -> DataFrame:
    """Compliance documents with family, default expiry and the names of author and approver, one row per event.

    ``_an`` and ``_sm`` tell whether the plan type mentions Initial or Annual, and Semi.
    """
    names = staff_names(people)
    approver = names.select(F.col("staff_id").alias("_ap_id"), F.col("name").alias("_ap_name"))
    author = names.select(F.col("staff_id").alias("_au_id"), F.col("name").alias("_au_name"))
    docs = (events.where(~F.col("event_name").isin(*EXCLUDED_EVENTS))
                  .join(approver, F.col("approved_by") == F.col("_ap_id"), "left")
                  .join(author, F.col("staff_id") == F.col("_au_id"), "left"))
    plan_type = F.lower(F.col("other_description"))
    return docs.select(
        "event_log_id", "people_id", "event_name", family_of("event_name").alias("family"), "program_name",
        F.col("other_description").alias("plan_type"),
        F.to_date("actual_date").alias("plan_date"),
        default_expiry("actual_date", "expiration_date").alias("expiration"),
        F.coalesce(F.col("_ap_name"), F.lit(NO_DATA)).alias("approved_by"),
        F.coalesce(F.to_date("approved_date"), _open_end()).alias("approved_date"),
        F.coalesce(F.col("_au_name"), F.lit(NO_DATA)).alias("staff"),
        "actual_date",
        F.coalesce(plan_type.contains("initial") | plan_type.contains("annual"), F.lit(False)).alias("_an"),
        F.coalesce(plan_type.contains("semi"), F.lit(False)).alias("_sm"))


def document_history(events: DataFrame, people: DataFrame) -> DataFrame:
    """``typed_documents`` with their ranks.

    rn ranks a person's documents of one family newest first (ties share a
    rank, NULL dates last); rn_an ranks rows whose plan type mentions
    Initial or Annual first, rn_sm those mentioning Semi.
    """
    return newest_first_ranks(typed_documents(events, people), ["people_id", "family"], "actual_date",
                              {"rn": None, "rn_an": "_an", "rn_sm": "_sm"}).select(*DOC_COLUMNS)


def newest_documents(docs: DataFrame) -> DataFrame:
    """``docs`` of known clients with marks for the rows that rank first: newest, newest_an and newest_sm.

    The statuses need no other rank, so one partial aggregate finds them.
    """
    keys = ["people_id", "family"]
    marks = {"newest": F.struct("actual_date"), "newest_an": F.struct("_an", "actual_date"), "newest_sm": F.struct("_sm", "actual_date")}
    known = docs.where(F.col("people_id").isNotNull())
    tops = known.groupBy(*keys).agg(*[F.max(order).alias(f"_{name}") for name, order in marks.items()])
    return known.join(tops, keys).withColumns({name: order == F.col(f"_{name}") for name, order in marks.items()})


DOC_COLUMNS = ["event_log_id", "people_id", "event_name", "family", "program_name", "plan_type", "plan_date",
               "expiration", "approved_by", "approved_date", "staff", "rn", "rn_an", "rn_sm"]


# ---------------------------------------------------------------- statuses

def _details(mask: Column | None = None) -> list[Column]:
    """Detail columns with sentinels; 'N/A' names and sentinel dates where ``mask``."""
    cols = {
        "last_date": F.coalesce(F.col("plan_date"), _open_end()),
        "expiration": F.coalesce(F.col("expiration"), _open_end()),
        "approved_by": F.coalesce(F.col("approved_by"), F.lit(NO_DATA)),
        "approved_date": F.coalesce(F.col("approved_date"), _open_end()),
        "staff": F.coalesce(F.col("staff"), F.lit(NO_DATA)),
    }
    if mask is not None:
        for name in cols:
            na = _open_end() if name in ("last_date", "expiration", "approved_date") else F.lit("N/A")
            cols[name] = F.when(mask, na).otherwise(cols[name])
    return [c.alias(n) for n, c in cols.items()]


def _renewal_rules(as_of: _dt.date, incomplete: Column | None = None) -> list[tuple[Column, str]]:
    """Approval, six-month warning, live and 60-day grace tests after the document is found."""
    live = F.col("expiration") > F.lit(as_of)
    m = calendar_months(F.lit(as_of), F.col("expiration"))
    inc = (live & (F.col("approved_by") == F.lit(NO_DATA)))
    if incomplete is not None:
        inc = inc & incomplete
    return [(inc, "Incomplete"), (m.between(0, 5), "Compliant < 6 Months"), (live, "Compliant")]


def _grace_rules(as_of: _dt.date) -> list[tuple[Column, str]]:
    d = F.datediff(F.lit(as_of), F.col("expiration"))
    return [(d.between(1, 59), "Overdue < 60 Days")]


DOC_FIELDS = ["event_log_id", "program_name", "plan_date", "expiration", "approved_by", "approved_date", "staff"]


def person_picks(docs: DataFrame) -> DataFrame:
    """Every document pick the statuses need, in one aggregate per person.

    Newest dated picks (care plan, money management, each program plan) are
    ``max(struct(actual_date, event_log_id, ...))``, so ties go to the
    greatest id.  Picks that keep ties (eligibility, notice, intake, the
    annual and semi-annual person plans) are the person's rank-1 rows,
    gathered as short lists.  One shuffle of the documents serves all
    eleven document types.
    """
    dated = F.col("actual_date").isNotNull()
    event = F.col("event_name")

    def newest(cond: Column, *extra: Column) -> Column:
        return F.max(F.when(cond & dated, F.struct("actual_date", *DOC_FIELDS, *extra)))

    def tied(cond: Column) -> Column:
        return F.collect_list(F.when(cond, F.struct(*DOC_FIELDS)))

    money = event.isin(*FUNDS_EVENTS)
    other_money = (event == "General Requirement") & F.lower(F.col("plan_type")).startswith("money")
    funds_scope = F.col("program_name").isNull() | F.col("program_name").isin(*IN_SCOPE_PROGRAMS)
    form = F.when(money, F.lit("Money")).otherwise(F.lit("Other")).alias("form_type")
    person_plan = F.col("family") == "Person Plan"
    aggs = [
        tied((event == "Eligibility Determination") & (F.col("newest"))).alias("_elig"),
        newest(event.isin("Care Plan", "Care Plan Update")).alias("_care"),
        newest((money | other_money) & funds_scope, form).alias("_funds"),
        *[newest(event.isin(*events)).alias(f"_plan{i}") for i, (_, events, _) in enumerate(PROGRAM_PLANS)],
        F.collect_list(F.when(person_plan & (F.col("newest_an")), F.struct(F.col("plan_date").alias("d"))))
        .alias("_annual"),
        F.collect_list(F.when(person_plan & (F.col("newest_sm")), F.struct(F.col("plan_date").alias("d"))))
        .alias("_semi"),
        *[tied((event == d) & (F.col("newest"))).alias(f"_presence{i}") for i, d in enumerate(PRESENCE_DOCUMENTS)],
    ]
    return docs.groupBy("people_id").agg(*aggs)


def enrolments_with_picks(enrol: DataFrame, docs: DataFrame) -> DataFrame:
    """In-scope enrolments, each with its client's document picks (one join)."""
    picks = person_picks(docs)
    return enrol.join(picks, enrol["client_people_id"] == picks["people_id"], "left").drop("people_id")


_BASE = ["_ek"] + ENROLMENT + ["discharged"]


def _eligibility(j: DataFrame, as_of) -> DataFrame:
    as_of = as_date(as_of)
    rows = j.select(*_BASE, F.explode_outer("_elig").alias("d")).select(*_BASE, "d.*")
    status = ladder([(F.col("event_log_id").isNull() | F.col("plan_date").isNull(), "Missing"),
                     (F.col("expiration") > F.lit(as_of), "Compliant"),
                     (F.col("discharged"), "N/A Discharged")], "Overdue")
    return rows.select("_ek", *ENROLMENT, F.lit("Eligibility").alias("document"), status.alias("status"),
                       *_details()).distinct()


def _care_plan(j: DataFrame, as_of) -> DataFrame:
    as_of = as_date(as_of)
    rows = j.select(*_BASE, "_care.*")
    exempt = F.col("program").isin(*CARE_PLAN_EXEMPT)
    status = ladder([(exempt, "N/A"), (F.col("event_log_id").isNull(), "Missing")]
                    + _renewal_rules(as_of) + [(F.col("discharged"), "N/A Discharged")]
                    + _grace_rules(as_of), "Overdue")
    return rows.select("_ek", *ENROLMENT, F.lit("Care Plan").alias("document"), status.alias("status"),
                       *_details(exempt))


def _funds(j: DataFrame, as_of) -> DataFrame:
    as_of = as_date(as_of)
    rows = j.select(*_BASE, "_funds.*")
    exempt = F.col("program").isin(*FUNDS_EXEMPT)
    status = ladder([(exempt, "N/A"), (F.col("event_log_id").isNull(), "Missing")]
                    + _renewal_rules(as_of, F.col("form_type") == "Money")
                    + [(F.col("discharged"), "N/A Discharged")] + _grace_rules(as_of), "Overdue")
    return rows.select("_ek", *ENROLMENT, "form_type", F.lit("Funds").alias("document"), status.alias("status"),
                       *_details(exempt))


def _program_plans(j: DataFrame, as_of) -> DataFrame:
    """One row per enrolment and plan family; a plan counts only for its own program."""
    as_of = as_date(as_of)
    families = F.array(*[F.struct(F.lit(f).alias("document"), F.lit(prefix).alias("_prefix"),
                                  F.col(f"_plan{i}").alias("d"))
                         for i, (f, _, prefix) in enumerate(PROGRAM_PLANS)])
    rows = j.select(*_BASE, F.explode(families).alias("_f")).select(*_BASE, "_f.document", "_f._prefix", "_f.d")
    present = F.col("d.event_log_id").isNotNull() & (F.col("d.program_name") == F.col("program"))
    rows = rows.select(*_BASE, "document", "_prefix",
                       *[F.when(present, F.col(f"d.{c}")).alias(c) for c in DOC_FIELDS])
    applies = F.col("program").startswith(F.col("_prefix"))
    status = ladder([(~applies, "N/A"), (F.col("discharged"), "N/A Discharged"),
                     (F.col("event_log_id").isNull(), "Missing")]
                    + _renewal_rules(as_of) + _grace_rules(as_of), "Overdue")
    return rows.select("_ek", *ENROLMENT, "document", status.alias("status"), *_details())


def _life_plans(j: DataFrame, as_of) -> DataFrame:
    """Every combination of tied annual and semi-annual person plans per enrolment."""
    as_of = as_date(as_of)
    rows = (j.select(*_BASE, "_semi", F.explode_outer("_annual").alias("_a"))
             .select(*_BASE, F.col("_a.d").alias("A"), F.explode_outer("_semi").alias("_s"))
             .select(*_BASE, "A", F.col("_s.d").alias("S")))
    a, s = F.col("A"), F.col("S")
    due = F.add_months(a, 12)
    m = calendar_months(F.lit(as_of), due)
    status = ladder([(F.col("discharged"), "N/A Discharged"), (a.isNull(), "Missing"),
                     (m.between(0, 5) & (s.isNull() | (s <= a)), "Semi-Annual Due"),
                     (m.between(0, 12), "Compliant"),
                     (F.datediff(F.lit(as_of), a).between(1, 59), "Overdue < 60 Days")], "Overdue")
    months_to_next = (F.when(a.isNull(), 0).when(F.col("discharged"), 99)
                       .when(due < F.lit(as_of), 0).otherwise(m)).cast("int")
    return rows.select("_ek", *ENROLMENT, F.lit("Person Plan").alias("document"), status.alias("status"),
                       a.alias("annual_date"),
                       F.when(s.isNull() | (s == a), _open_end()).otherwise(s).alias("semi_date"),
                       F.when(s.isNull() | (s < a), 1).otherwise(0).cast("int").alias("semi_before_annual"),
                       months_to_next.alias("months_to_next"))


def _presence(j: DataFrame) -> DataFrame:
    documents = F.array(*[F.struct(F.lit(d).alias("document"), F.col(f"_presence{i}").alias("docs"))
                          for i, d in enumerate(PRESENCE_DOCUMENTS)])
    rows = (j.select(*_BASE, F.explode(documents).alias("_p"))
             .select(*_BASE, "_p.document", F.explode_outer("_p.docs").alias("d"))
             .select(*_BASE, "document", "d.*"))
    status = ladder([(F.col("event_log_id").isNull() | F.col("plan_date").isNull(), "Missing")], "Compliant")
    return rows.select("_ek", *ENROLMENT, "document", status.alias("status"), *_details()).distinct()


class _Inputs:
    """In-scope enrolments joined to their clients' document picks, built once per run.

    With ``shared`` (jobs that evaluate every document type) the joined
    enrolments are checkpointed into the shared checkpoint folder, so the
    ranking and the per-person aggregate run once and a lost executor
    recomputes from those files instead of the whole lineage.
    """

    def __init__(self, roster: DataFrame, events: DataFrame, people: DataFrame, as_of, shared: bool = False):
        self.as_of = as_date(as_of)
        self.enrol = _with_key(roster_in_scope(roster, self.as_of))
        self.joined = enrolments_with_picks(self.enrol, newest_documents(typed_documents(events, people)))
        if shared:
            checkpoint_root(events.sparkSession)
            self.joined = self.joined.checkpoint(eager=True)


def _public(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(*columns)


def eligibility_status(roster, events, people, as_of=DEFAULT_AS_OF) -> DataFrame:
    i = _Inputs(roster, events, people, as_of)
    return _public(_eligibility(i.joined, i.as_of), STATUS_COLUMNS).distinct()


def care_plan_status(roster, events, people, as_of=DEFAULT_AS_OF) -> DataFrame:
    i = _Inputs(roster, events, people, as_of)
    return _public(_care_plan(i.joined, i.as_of), STATUS_COLUMNS)


def funds_management_status(roster, events, people, as_of=DEFAULT_AS_OF) -> DataFrame:
    i = _Inputs(roster, events, people, as_of)
    cols = ENROLMENT + ["form_type"] + STATUS_COLUMNS[len(ENROLMENT):]
    return _public(_funds(i.joined, i.as_of), cols)


def program_plan_status(roster, events, people, as_of=DEFAULT_AS_OF) -> DataFrame:
    i = _Inputs(roster, events, people, as_of)
    cols = ENROLMENT + ["family"] + STATUS_COLUMNS[len(ENROLMENT):]
    return _public(_program_plans(i.joined, i.as_of).withColumnRenamed("document", "family"), cols)


def life_plan_status(roster, events, people, as_of=DEFAULT_AS_OF) -> DataFrame:
    i = _Inputs(roster, events, people, as_of)
    return _public(_life_plans(i.joined, i.as_of),
                   ENROLMENT + ["status", "annual_date", "semi_date", "semi_before_annual", "months_to_next"])


def notice_and_intake_status(roster, events, people, as_of=DEFAULT_AS_OF) -> DataFrame:
    i = _Inputs(roster, events, people, as_of)
    cols = ENROLMENT + ["document"] + STATUS_COLUMNS[len(ENROLMENT):]
    return _public(_presence(i.joined), cols).distinct()


LONG_COLUMNS = ["_ek"] + ENROLMENT + ["document", "status", "last_date", "expiration", "approved_by",
                                      "approved_date", "staff", "form_type", "annual_date", "semi_date",
                                      "semi_before_annual", "months_to_next"]


def all_statuses(i: _Inputs) -> DataFrame:
    """Status rows of every document type in one long layout (NULL where not used)."""
    def fit(df: DataFrame) -> DataFrame:
        return df.select(*[F.col(c) if c in df.columns else F.lit(None).alias(c) for c in LONG_COLUMNS])
    frames = [_eligibility(i.joined, i.as_of), _care_plan(i.joined, i.as_of), _funds(i.joined, i.as_of),
              _program_plans(i.joined, i.as_of), _life_plans(i.joined, i.as_of), _presence(i.joined)]
    typed = []
    for df in frames:
        f = fit(df)
        typed.append(f.select(
            *[F.col(c).cast(t) for c, t in zip(LONG_COLUMNS, _LONG_TYPES)]))
    return union_by_position(typed)


_LONG_TYPES = ["bigint", "string", "string", "date", "date", "string", "string", "date", "date", "string",
               "date", "string", "string", "date", "date", "int", "int"]

REPORT_DOCUMENTS = ["Eligibility", "Care Plan", "Funds", "Work Readiness", "Residence", "Shared Living",
                    "Home Support", "Day Program", "Person Plan", "Determination Notice", "Intake Packet"]


def compliance_report(roster, events, people, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per in-scope enrolment with every document type's statuses.

    Each document type is an array of status structs (several when tied
    newest documents exist), sorted, so ties are kept without multiplying
    across document types.
    """
    i = _Inputs(roster, events, people, as_of, shared=True)
    long = all_statuses(i)
    detail = F.struct(*[F.col(c) for c in LONG_COLUMNS[6:]])
    per_doc = long.groupBy("_ek", "client_people_id", "program", "document").agg(
        F.array_sort(F.collect_set(detail)).alias("entries"))
    wide = per_doc.groupBy("_ek", "client_people_id", "program").pivot("document", REPORT_DOCUMENTS).agg(
        F.first("entries"))
    renamed = wide.select("_ek", "client_people_id", "program",
                          *[F.col(f"`{d}`").alias(d.lower().replace(" ", "_")) for d in REPORT_DOCUMENTS])
    enrolments = i.joined.select(*ROSTER_COLUMNS, "discharged", "_ek")
    report = enrolments.join(renamed, ["_ek", "client_people_id", "program"], "left")
    return report.select(*ROSTER_COLUMNS, "discharged",
                         *[d.lower().replace(" ", "_") for d in REPORT_DOCUMENTS],
                         F.lit(i.as_of).alias("as_of"))


def publish_compliance_report(roster, events, people, path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rebuild the report and replace the published table at ``path`` in one step; read it back."""
    return publish(compliance_report(roster, events, people, as_of), path)


def status_counts(roster, events, people, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct enrolments per (program, document, status)."""
    long = all_statuses(_Inputs(roster, events, people, as_of, shared=True))
    return long.groupBy("program", "document", "status").agg(
        F.count_distinct(F.struct(*ENROLMENT)).alias("enrolments"))


def overdue_worklist(roster, events, people, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Overdue documents per enrolment, most overdue first."""
    i = _Inputs(roster, events, people, as_of, shared=True)
    long = all_statuses(i).where(F.col("status").isin("Overdue", "Overdue < 60 Days"))
    due = F.when(F.col("document") == "Person Plan", F.add_months("annual_date", 12)).otherwise(F.col("expiration"))
    rows = long.select("client_people_id", "program", "program_start", "document", "status",
                       due.alias("due")).distinct()
    return (rows.withColumn("days_overdue", F.datediff(F.lit(i.as_of), F.col("due")).cast("int"))
                .orderBy(F.col("days_overdue").desc(), "client_people_id", "program", "document"))


def expiry_outlook(roster, events, people, as_of=DEFAULT_AS_OF, months: int = 12) -> DataFrame:
    """Enrolments with a document expiring in each of the next ``months`` months.

    Uses the status rows of every document type that apply; a document counts
    in the month of its expiration (for a person plan, twelve months after the
    annual date) when that falls after ``as_of`` and within the horizon.  One row per (program, document,
    expiry month): distinct enrolments and how many of them are already in
    the six-month warning.
    """
    i = _Inputs(roster, events, people, as_of, shared=True)
    horizon = F.add_months(F.lit(i.as_of), months)
    due = F.when(F.col("document") == "Person Plan", F.add_months("annual_date", 12)).otherwise(F.col("expiration"))
    long = all_statuses(i).where(~F.col("status").startswith("N/A")).withColumn("expiration", due).where(
        (F.col("expiration") > F.lit(i.as_of)) & (F.col("expiration") <= horizon))
    enrolment = F.struct(*ENROLMENT)
    return long.groupBy("program", "document", F.trunc("expiration", "month").alias("expiry_month")).agg(
        F.count_distinct(enrolment).alias("enrolments"),
        F.count_distinct(F.when(F.col("status") == "Compliant < 6 Months", enrolment)).alias("warned"))


# ---------------------------------------------------------------- event-log summaries

def latest_document_per_definition(events: DataFrame) -> DataFrame:
    """Newest dated document per (client, definition) and the pair's document count."""
    e = events.where(F.col("people_id").isNotNull())
    agg = e.groupBy("people_id", "event_definition_id").agg(
        F.max(F.struct("actual_date", "event_log_id", "event_name")).alias("_n"),
        F.count(F.lit(1)).alias("documents"))
    return agg.where(F.col("_n.actual_date").isNotNull()).select(
        "people_id", "event_definition_id", F.col("_n.event_name").alias("event_name"),
        F.col("_n.event_log_id").alias("event_log_id"), F.col("_n.actual_date").alias("latest_actual"),
        "documents")


def staff_document_counts(events: DataFrame, people: DataFrame) -> DataFrame:
    """Authored and approved documents and distinct clients per staff member.

    Events are reduced per staff id before the join, so the join sees one
    row per staff member.
    """
    authored = (events.where(F.col("staff_id").isNotNull())
                      .groupBy("staff_id")
                      .agg(F.count(F.lit(1)).alias("authored"),
                           F.count_distinct("people_id").alias("clients")))
    approved = (events.where(F.col("approved_by").isNotNull())
                      .groupBy(F.col("approved_by").alias("staff_id"))
                      .agg(F.count(F.lit(1)).alias("approved")))
    staff = people.where(F.col("staff_id").isNotNull()).select(
        "staff_id", short_name("last_name", "first_name", NO_DATA).alias("staff_name"))
    j = staff.join(authored, "staff_id", "left").join(approved, "staff_id", "left")
    return j.select("staff_id", "staff_name",
                    F.coalesce("authored", F.lit(0)).cast("bigint").alias("authored"),
                    F.coalesce("approved", F.lit(0)).cast("bigint").alias("approved"),
                    F.coalesce("clients", F.lit(0)).cast("bigint").alias("clients"))


def approval_lag_by_family(events: DataFrame) -> DataFrame:
    """Document, approval and dated counts plus median and mean approval lag per family."""
    lag = F.datediff(F.to_date("approved_date"), F.to_date("actual_date"))
    e = events.select(family_of("event_name").alias("family"), "approved_by", lag.alias("lag"))
    return e.groupBy("family").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count("approved_by").alias("approved"),
        F.count("lag").alias("dated"),
        F.percentile(F.col("lag"), F.lit(0.5)).cast("double").alias("median_lag"),
        F.avg("lag").cast("double").alias("mean_lag"))


def approval_lag_by_staff(events: DataFrame, people: DataFrame) -> DataFrame:
    """Approved documents and approval lag (days) per approving staff member.

    Events are reduced per approver before the join to staff names;
    approvers who are no known staff member are left out.
    """
    lag = F.datediff(F.to_date("approved_date"), F.to_date("actual_date"))
    per = (events.where(F.col("approved_by").isNotNull())
                 .groupBy(F.col("approved_by").alias("staff_id"))
                 .agg(F.count(F.lit(1)).alias("approved"), F.count(lag).alias("dated"),
                      F.percentile(lag, F.lit(0.5)).cast("double").alias("median_lag"),
                      F.avg(lag).cast("double").alias("mean_lag")))
    return staff_names(people).join(per, "staff_id").select(
        "staff_id", F.col("name").alias("staff_name"), "approved", "dated", "median_lag", "mean_lag")


def import_remote_event_log(spark: SparkSession, url: str, slices: int = 4, properties: dict | None = None) -> DataFrame:
    """Read the document log and people from a database in parallel; add author names.

    The log is sliced by ``actual_date`` and people by ``people_id``, each into
    parts with about the same number of rows.  Names are joined in Spark after
    the read.
    """
    props = dict(properties or {})
    props.setdefault("preferTimestampNTZ", "true")
    events = read_sliced_evenly(spark, url, "event_log", "actual_date", slices, props)
    people = read_sliced_evenly(spark, url, "people", "people_id", slices, props)
    names = staff_names(people).select(F.col("staff_id").alias("_sid"), F.col("name").alias("staff"))
    joined = events.join(names, events["staff_id"] == names["_sid"], "left")
    return joined.select(*[events[c] for c in EVENT_COLUMNS],
                         F.coalesce(F.col("staff"), F.lit(NO_DATA)).alias("staff"))


EVENT_COLUMNS = ["event_log_id", "people_id", "event_definition_id", "event_name", "staff_id", "approved_by",
                 "program_name", "actual_date", "expiration_date", "approved_date", "other_description"]


# ---------------------------------------------------------------- jobs

def _tables(spark: SparkSession, folder: str):
    return (read_table(spark, folder, "client_roster"), read_table(spark, folder, "event_log"),
            read_table(spark, folder, "people"))


def run_roster_in_scope(spark, folder):
    return roster_in_scope(read_table(spark, folder, "client_roster"))


def run_document_history(spark, folder):
    return document_history(read_table(spark, folder, "event_log"),
                            read_table(spark, folder, "people")).select(*DOC_COLUMNS)


def run_eligibility_status(spark, folder):
    return eligibility_status(*_tables(spark, folder))


def run_care_plan_status(spark, folder):
    return care_plan_status(*_tables(spark, folder))


def run_funds_management_status(spark, folder):
    return funds_management_status(*_tables(spark, folder))


def run_program_plan_status(spark, folder):
    return program_plan_status(*_tables(spark, folder))


def run_life_plan_status(spark, folder):
    return life_plan_status(*_tables(spark, folder))


def run_notice_and_intake_status(spark, folder):
    return notice_and_intake_status(*_tables(spark, folder))


def run_compliance_report(spark, folder, path: str | None = None):
    return publish_compliance_report(*_tables(spark, folder), path or scratch_path(spark, "compliance_report"))


def run_compliance_status_counts(spark, folder):
    return status_counts(*_tables(spark, folder))


def run_overdue_worklist(spark, folder):
    return overdue_worklist(*_tables(spark, folder))


def run_document_expiry_outlook(spark, folder):
    return expiry_outlook(*_tables(spark, folder))


def run_latest_document_per_definition(spark, folder):
    return latest_document_per_definition(read_table(spark, folder, "event_log"))


def run_staff_document_counts(spark, folder):
    return staff_document_counts(read_table(spark, folder, "event_log"), read_table(spark, folder, "people"))


def run_approval_lag_by_staff(spark, folder):
    return approval_lag_by_staff(read_table(spark, folder, "event_log"), read_table(spark, folder, "people"))


def run_approval_lag_by_family(spark, folder):
    return approval_lag_by_family(read_table(spark, folder, "event_log"))


# ---------------------------------------------------------------- DuckDB statements the tests compare with

_ROSTER_SQL = """
roster AS (
  SELECT DISTINCT client_people_id, child, cin, program, region, facility, age, program_start, program_end,
         program_end <> DATE '2099-01-01' AS discharged
  FROM client_roster
  WHERE program IN ('Home Support', 'Home Support (Self-Directed)', 'Day Program', 'Care Residence',
                    'Work Readiness', 'Shared Living - Staffed', 'Shared Living - Assisted')
    AND program_end >= DATE '2020-07-01')
"""

_DOCS_SQL = """
names AS (
  SELECT staff_id, min(CASE WHEN last_name IS NULL THEN 'NO DATA'
                            ELSE last_name || ', ' || coalesce(first_name, '') END) AS name
  FROM people WHERE staff_id IS NOT NULL GROUP BY staff_id),
d0 AS (
  SELECT e.event_log_id, e.people_id, e.event_name,
    regexp_replace(e.event_name, ' \\(legacy form\\)$', '') AS family, e.program_name,
    e.other_description AS plan_type, CAST(e.actual_date AS DATE) AS plan_date,
    coalesce(CAST(e.expiration_date AS DATE), CAST(CAST(e.actual_date AS DATE) + INTERVAL 12 MONTH AS DATE))
      AS expiration,
    coalesce(ap.name, 'NO DATA') AS approved_by,
    coalesce(CAST(e.approved_date AS DATE), DATE '2099-01-01') AS approved_date,
    coalesce(au.name, 'NO DATA') AS staff, e.actual_date,
    coalesce(lower(e.other_description) LIKE '%initial%' OR lower(e.other_description) LIKE '%annual%', false)
      AS an,
    coalesce(lower(e.other_description) LIKE '%semi%', false) AS sm
  FROM event_log e LEFT JOIN names ap ON e.approved_by = ap.staff_id
                   LEFT JOIN names au ON e.staff_id = au.staff_id
  WHERE e.event_name NOT IN ('Progress Note', 'Incident Report')),
docs AS (
  SELECT *,
    dense_rank() OVER (PARTITION BY people_id, family ORDER BY actual_date DESC NULLS LAST)::INT AS rn,
    dense_rank() OVER (PARTITION BY people_id, family ORDER BY an DESC, actual_date DESC NULLS LAST)::INT AS rn_an,
    dense_rank() OVER (PARTITION BY people_id, family ORDER BY sm DESC, actual_date DESC NULLS LAST)::INT AS rn_sm
  FROM d0)
"""

_DETAILS_SQL = """coalesce(plan_date, DATE '2099-01-01') AS last_date,
  coalesce(expiration, DATE '2099-01-01') AS expiration, coalesce(approved_by, 'NO DATA') AS approved_by,
  coalesce(approved_date, DATE '2099-01-01') AS approved_date, coalesce(staff, 'NO DATA') AS staff"""

_MASKED_SQL = """CASE WHEN status = 'N/A' THEN DATE '2099-01-01' ELSE coalesce(plan_date, DATE '2099-01-01') END
    AS last_date,
  CASE WHEN status = 'N/A' THEN DATE '2099-01-01' ELSE coalesce(expiration, DATE '2099-01-01') END AS expiration,
  CASE WHEN status = 'N/A' THEN 'N/A' ELSE coalesce(approved_by, 'NO DATA') END AS approved_by,
  CASE WHEN status = 'N/A' THEN DATE '2099-01-01' ELSE coalesce(approved_date, DATE '2099-01-01') END
    AS approved_date,
  CASE WHEN status = 'N/A' THEN 'N/A' ELSE coalesce(staff, 'NO DATA') END AS staff"""

_M_SQL = "((year(expiration) - 2021) * 12 + month(expiration) - 7)"
_D_SQL = "date_diff('day', expiration, DATE '2021-07-01')"
_RENEWAL_SQL = f"""WHEN expiration > DATE '2021-07-01' AND approved_by = 'NO DATA' THEN 'Incomplete'
      WHEN {_M_SQL} BETWEEN 0 AND 5 THEN 'Compliant < 6 Months'
      WHEN expiration > DATE '2021-07-01' THEN 'Compliant'"""

ROSTER_IN_SCOPE_SQL = "WITH " + _ROSTER_SQL + "SELECT * FROM roster"

DOCUMENT_HISTORY_SQL = "WITH " + _DOCS_SQL + """
SELECT event_log_id, people_id, event_name, family, program_name, plan_type, plan_date, expiration,
       approved_by, approved_date, staff, rn, rn_an, rn_sm FROM docs
"""

_ELIGIBILITY_SQL = """
elig AS (
  SELECT DISTINCT r.client_people_id, r.program, r.program_start, r.program_end,
    CASE WHEN d.event_log_id IS NULL OR d.plan_date IS NULL THEN 'Missing'
         WHEN d.expiration > DATE '2021-07-01' THEN 'Compliant'
         WHEN r.discharged THEN 'N/A Discharged' ELSE 'Overdue' END AS status,
    """ + _DETAILS_SQL + """
  FROM roster r LEFT JOIN (SELECT * FROM docs WHERE event_name = 'Eligibility Determination' AND rn = 1) d
    ON r.client_people_id = d.people_id)
"""

_CARE_SQL = """
care_doc AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY people_id
                                              ORDER BY actual_date DESC, event_log_id DESC) AS k
                 FROM docs WHERE event_name IN ('Care Plan', 'Care Plan Update') AND actual_date IS NOT NULL)
  WHERE k = 1),
care0 AS (
  SELECT r.client_people_id, r.program, r.program_start, r.program_end, d.plan_date, d.expiration,
    d.approved_by, d.approved_date, d.staff,
    CASE WHEN r.program IN ('Home Support', 'Home Support (Self-Directed)', 'Day Program', 'Care Residence')
           THEN 'N/A'
         WHEN d.event_log_id IS NULL THEN 'Missing'
         """ + _RENEWAL_SQL + f"""
         WHEN r.discharged THEN 'N/A Discharged'
         WHEN {_D_SQL} BETWEEN 1 AND 59 THEN 'Overdue < 60 Days' ELSE 'Overdue' END AS status
  FROM roster r LEFT JOIN care_doc d ON r.client_people_id = d.people_id),
care AS (SELECT client_people_id, program, program_start, program_end, status, """ + _MASKED_SQL + """ FROM care0)
"""

_FUNDS_SQL = """
funds_doc AS (
  SELECT * FROM (
    SELECT *, CASE WHEN event_name IN ('Funds Assessment', 'Funds Plan', 'Funds Review') THEN 'Money'
                   ELSE 'Other' END AS form_type,
           row_number() OVER (PARTITION BY people_id ORDER BY actual_date DESC, event_log_id DESC) AS k
    FROM docs
    WHERE (event_name IN ('Funds Assessment', 'Funds Plan', 'Funds Review')
           OR (event_name = 'General Requirement' AND lower(plan_type) LIKE 'money%'))
      AND (program_name IS NULL OR program_name IN ('Home Support', 'Home Support (Self-Directed)',
           'Day Program', 'Care Residence', 'Work Readiness', 'Shared Living - Staffed',
           'Shared Living - Assisted'))
      AND actual_date IS NOT NULL)
  WHERE k = 1),
funds0 AS (
  SELECT r.client_people_id, r.program, r.program_start, r.program_end, d.form_type, d.plan_date,
    d.expiration, d.approved_by, d.approved_date, d.staff,
    CASE WHEN r.program IN ('Home Support', 'Home Support (Self-Directed)', 'Day Program') THEN 'N/A'
         WHEN d.event_log_id IS NULL THEN 'Missing'
         WHEN d.form_type = 'Money' AND expiration > DATE '2021-07-01' AND approved_by = 'NO DATA'
           THEN 'Incomplete'
         """ + f"""WHEN {_M_SQL} BETWEEN 0 AND 5 THEN 'Compliant < 6 Months'
         WHEN expiration > DATE '2021-07-01' THEN 'Compliant'
         WHEN r.discharged THEN 'N/A Discharged'
         WHEN {_D_SQL} BETWEEN 1 AND 59 THEN 'Overdue < 60 Days' ELSE 'Overdue' END AS status
  FROM roster r LEFT JOIN funds_doc d ON r.client_people_id = d.people_id),
funds AS (SELECT client_people_id, program, program_start, program_end, form_type, status, """ + _MASKED_SQL + """
          FROM funds0)
"""

_PROGRAM_SQL = """
fam(family, prefix) AS (VALUES ('Work Readiness', 'Work Readiness'), ('Residence', 'Care Residence'),
  ('Shared Living', 'Shared Living'), ('Home Support', 'Home Support'), ('Day Program', 'Day Program')),
plan_doc AS (
  SELECT * FROM (
    SELECT *, CASE WHEN event_name IN ('Work Readiness Plan', 'Work Readiness Review') THEN 'Work Readiness'
                   WHEN event_name IN ('Residence Plan', 'Residence Plan (legacy form)') THEN 'Residence'
                   WHEN event_name IN ('Shared Living Plan', 'Shared Living Review') THEN 'Shared Living'
                   WHEN event_name IN ('Home Support Plan', 'Home Support Review') THEN 'Home Support'
                   WHEN event_name IN ('Day Program Plan', 'Day Program Review') THEN 'Day Program' END AS pf
    FROM docs WHERE actual_date IS NOT NULL) x
  WHERE pf IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY people_id, pf ORDER BY actual_date DESC, event_log_id DESC) = 1),
prog AS (
  SELECT r.client_people_id, r.program, r.program_start, r.program_end, f.family,
    CASE WHEN NOT starts_with(r.program, f.prefix) THEN 'N/A'
         WHEN r.discharged THEN 'N/A Discharged'
         WHEN d.event_log_id IS NULL THEN 'Missing'
         """ + _RENEWAL_SQL + f"""
         WHEN {_D_SQL} BETWEEN 1 AND 59 THEN 'Overdue < 60 Days' ELSE 'Overdue' END AS status,
    """ + _DETAILS_SQL + """
  FROM roster r CROSS JOIN fam f
  LEFT JOIN plan_doc d ON r.client_people_id = d.people_id AND d.pf = f.family AND r.program = d.program_name)
"""

_LIFE_SQL = """
life AS (
  SELECT r.client_people_id, r.program, r.program_start, r.program_end,
    CASE WHEN r.discharged THEN 'N/A Discharged'
         WHEN a.A IS NULL THEN 'Missing'
         WHEN ((year(a.A) + 1 - 2021) * 12 + month(a.A) - 7) BETWEEN 0 AND 5 AND (s.S IS NULL OR s.S <= a.A)
           THEN 'Semi-Annual Due'
         WHEN ((year(a.A) + 1 - 2021) * 12 + month(a.A) - 7) BETWEEN 0 AND 12 THEN 'Compliant'
         WHEN date_diff('day', a.A, DATE '2021-07-01') BETWEEN 1 AND 59 THEN 'Overdue < 60 Days'
         ELSE 'Overdue' END AS status,
    a.A AS annual_date,
    CASE WHEN s.S IS NULL OR s.S = a.A THEN DATE '2099-01-01' ELSE s.S END AS semi_date,
    CASE WHEN s.S IS NULL OR s.S < a.A THEN 1 ELSE 0 END AS semi_before_annual,
    (CASE WHEN a.A IS NULL THEN 0 WHEN r.discharged THEN 99
          WHEN CAST(a.A + INTERVAL 12 MONTH AS DATE) < DATE '2021-07-01' THEN 0
          ELSE (year(a.A) + 1 - 2021) * 12 + month(a.A) - 7 END)::INT AS months_to_next
  FROM roster r
  LEFT JOIN (SELECT people_id, plan_date AS A FROM docs WHERE family = 'Person Plan' AND rn_an = 1) a
    ON r.client_people_id = a.people_id
  LEFT JOIN (SELECT people_id, plan_date AS S FROM docs WHERE family = 'Person Plan' AND rn_sm = 1) s
    ON r.client_people_id = s.people_id)
"""

_NOTICE_SQL = """
pres(document) AS (VALUES ('Determination Notice'), ('Intake Packet')),
notice AS (
  SELECT DISTINCT r.client_people_id, r.program, r.program_start, r.program_end, p.document,
    CASE WHEN d.event_log_id IS NULL OR d.plan_date IS NULL THEN 'Missing' ELSE 'Compliant' END AS status,
    """ + _DETAILS_SQL + """
  FROM roster r CROSS JOIN pres p
  LEFT JOIN (SELECT * FROM docs WHERE rn = 1) d ON r.client_people_id = d.people_id AND d.event_name = p.document)
"""

_ALL_SQL = "WITH " + ",".join([_ROSTER_SQL, _DOCS_SQL, _ELIGIBILITY_SQL, _CARE_SQL, _FUNDS_SQL,
                                _PROGRAM_SQL, _LIFE_SQL, _NOTICE_SQL])

ELIGIBILITY_STATUS_SQL = _ALL_SQL + " SELECT * FROM elig"
CARE_PLAN_STATUS_SQL = _ALL_SQL + " SELECT * FROM care"
FUNDS_MANAGEMENT_STATUS_SQL = _ALL_SQL + " SELECT * FROM funds"
PROGRAM_PLAN_STATUS_SQL = _ALL_SQL + " SELECT * FROM prog"
LIFE_PLAN_STATUS_SQL = _ALL_SQL + " SELECT * FROM life"
NOTICE_AND_INTAKE_STATUS_SQL = _ALL_SQL + " SELECT * FROM notice"

_LONG_SQL = """,
long AS (
  SELECT client_people_id, program, program_start, program_end, 'Eligibility' AS document, status,
         expiration AS due FROM elig
  UNION ALL SELECT client_people_id, program, program_start, program_end, 'Care Plan', status, expiration FROM care
  UNION ALL SELECT client_people_id, program, program_start, program_end, 'Funds', status, expiration FROM funds
  UNION ALL SELECT client_people_id, program, program_start, program_end, family, status, expiration FROM prog
  UNION ALL SELECT client_people_id, program, program_start, program_end, 'Person Plan', status,
                   CAST(annual_date + INTERVAL 12 MONTH AS DATE) FROM life
  UNION ALL SELECT client_people_id, program, program_start, program_end, document, status, expiration
            FROM notice)
"""

COMPLIANCE_STATUS_COUNTS_SQL = _ALL_SQL + _LONG_SQL + """
SELECT program, document, status,
       count(DISTINCT (client_people_id, program, program_start, program_end))::BIGINT AS enrolments
FROM long GROUP BY 1, 2, 3
"""

OVERDUE_WORKLIST_SQL = _ALL_SQL + _LONG_SQL + """
SELECT DISTINCT client_people_id, program, program_start, document, status, due,
       date_diff('day', due, DATE '2021-07-01')::INT AS days_overdue
FROM long WHERE status IN ('Overdue', 'Overdue < 60 Days')
ORDER BY days_overdue DESC, client_people_id, program, document
"""

LATEST_DOCUMENT_PER_DEFINITION_SQL = """
SELECT people_id, event_definition_id,
  arg_max(event_name, (actual_date, event_log_id)) FILTER (WHERE actual_date IS NOT NULL) AS event_name,
  arg_max(event_log_id, (actual_date, event_log_id)) FILTER (WHERE actual_date IS NOT NULL) AS event_log_id,
  max(actual_date) AS latest_actual, count(*)::BIGINT AS documents
FROM event_log WHERE people_id IS NOT NULL
GROUP BY 1, 2 HAVING max(actual_date) IS NOT NULL
"""

STAFF_DOCUMENT_COUNTS_SQL = """
SELECT p.staff_id,
  CASE WHEN p.last_name IS NULL THEN 'NO DATA' ELSE p.last_name || ', ' || coalesce(p.first_name, '') END
    AS staff_name,
  (SELECT count(*) FROM event_log e WHERE e.staff_id = p.staff_id)::BIGINT AS authored,
  (SELECT count(*) FROM event_log e WHERE e.approved_by = p.staff_id)::BIGINT AS approved,
  (SELECT count(DISTINCT e.people_id) FROM event_log e WHERE e.staff_id = p.staff_id)::BIGINT AS clients
FROM people p WHERE p.staff_id IS NOT NULL
"""

APPROVAL_LAG_BY_STAFF_SQL = """
WITH names AS (
  SELECT staff_id, min(CASE WHEN last_name IS NULL THEN 'NO DATA'
                            ELSE last_name || ', ' || coalesce(first_name, '') END) AS name
  FROM people WHERE staff_id IS NOT NULL GROUP BY staff_id),
e AS (SELECT approved_by AS staff_id,
             date_diff('day', CAST(actual_date AS DATE), CAST(approved_date AS DATE)) AS lag
      FROM event_log WHERE approved_by IS NOT NULL)
SELECT n.staff_id, n.name AS staff_name, count(*)::BIGINT AS approved, count(lag)::BIGINT AS dated,
       quantile_cont(lag, 0.5)::DOUBLE AS median_lag, avg(lag)::DOUBLE AS mean_lag
FROM e JOIN names n USING (staff_id) GROUP BY n.staff_id, n.name
"""

APPROVAL_LAG_BY_FAMILY_SQL = """
WITH e AS (
  SELECT regexp_replace(event_name, ' \\(legacy form\\)$', '') AS family, approved_by,
         date_diff('day', CAST(actual_date AS DATE), CAST(approved_date AS DATE)) AS lag
  FROM event_log)
SELECT family, count(*)::BIGINT AS documents, count(approved_by)::BIGINT AS approved,
  count(lag)::BIGINT AS dated, quantile_cont(lag, 0.5)::DOUBLE AS median_lag, avg(lag)::DOUBLE AS mean_lag
FROM e GROUP BY family
"""


# ---------------------------------------------------------------- requirement texts

REQUIREMENT_EVENTS = ("Person Plan", "Person Plan (legacy form)", "General Requirement")


def requirement_text_audit(events: DataFrame) -> DataFrame:
    """Requirement texts that the text patterns miss or class twice, for correction at the source.

    A text should be exactly one of annual (holds "Initial" or "Annual"), semi
    (holds "Semi") or money (begins with "Money"), letter case ignored.
    """
    text = F.col("other_description")
    classes = F.array_compact(F.array(
        F.when(text.ilike("%initial%") | text.ilike("%annual%"), F.lit("annual")),
        F.when(text.ilike("%semi%"), F.lit("semi")),
        F.when(text.ilike("money%"), F.lit("money"))))
    texts = events.where(F.col("event_name").isin(*REQUIREMENT_EVENTS)).groupBy("event_name", "other_description").agg(
        F.count(F.lit(1)).alias("documents"), F.count_distinct("people_id").alias("clients"))
    return texts.select("event_name", "other_description", classes.alias("classes"), "documents", "clients") \
        .where(F.size("classes") != 1)


def run_requirement_text_audit(spark: SparkSession, folder: str) -> DataFrame:
    return requirement_text_audit(read_table(spark, folder, "event_log"))


REQUIREMENT_TEXT_AUDIT_SQL = """
SELECT * FROM (
  SELECT event_name, other_description,
         list_filter([CASE WHEN other_description ILIKE '%initial%' OR other_description ILIKE '%annual%' THEN 'annual' END,
                      CASE WHEN other_description ILIKE '%semi%' THEN 'semi' END,
                      CASE WHEN other_description ILIKE 'money%' THEN 'money' END], lambda x: x IS NOT NULL) AS classes,
         count(*) AS documents, count(DISTINCT people_id) AS clients
  FROM event_log WHERE event_name IN ('Person Plan', 'Person Plan (legacy form)', 'General Requirement')
  GROUP BY event_name, other_description)
WHERE len(classes) <> 1
"""
