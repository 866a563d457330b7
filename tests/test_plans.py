"""Physical-plan checks: pushed filters, pruned columns, no Python in batch jobs."""

import pytest

from tallyspark.plans import census, compliance, contacts, ledger, loans, marketplace


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_service_date_bound_reaches_scan(spark, sf001):
    text = plan_text(ledger.run_revenue_ledger_lines(spark, sf001))
    assert "PushedFilters: [IsNotNull(invoice_from_date), GreaterThanOrEqual(invoice_from_date" in text


def test_duplicate_audit_reads_one_column(spark, sf001):
    text = plan_text(marketplace.run_duplicate_order_ids(spark, sf001))
    assert "ReadSchema: struct<orderid:bigint>" in text


def test_vertical_filter_reaches_company_scan(spark, sf001):
    text = plan_text(marketplace.run_cohort_retention(spark, sf001))
    assert "EqualTo(business_type,1)" in text
    assert "ReadSchema: struct<company_id:bigint,date_completed_localtime:timestamp_ntz,userid:bigint>" in text


@pytest.mark.parametrize("job", [
    marketplace.run_cohort_retention_by_vertical, marketplace.run_validate_orders,
    loans.run_sector_loan_summary, loans.run_school_sales_targets,
    ledger.run_ledger_extract, ledger.run_receivable_donor_lookup,
    compliance.run_compliance_status_counts, compliance.run_document_history,
    census.run_income_bayes_scores, census.run_census_profile,
    contacts.run_contact_block_stack, contacts.run_measure_residue,
])
def test_no_python_in_batch_jobs(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert "Python" not in text and "ArrowEval" not in text and "BatchEval" not in text


def test_bayes_scoring_scans_census_once(spark, sf001):
    text = plan_text(census.run_income_bayes_scores(spark, sf001))
    assert text.count("BroadcastHashJoin") == 4 and "SortMergeJoin" not in text
    assert text.count("Scan parquet") == 1


def test_compliance_documents_shuffled_once_per_key(spark, sf001):
    text = plan_text(compliance.run_eligibility_status(spark, sf001))
    people_shuffles = [line for line in text.splitlines()
                       if "Exchange hashpartitioning(people_id" in line]
    assert len(people_shuffles) == 2  # newest dates by (person, family), picks by person
    assert "Window" not in text


def test_extract_scans_each_table_twice_at_most(spark, sf001):
    text = plan_text(ledger.run_ledger_extract(spark, sf001))
    assert text.count("Scan parquet") == 8      # lines and donors; invoices for units and vendors


def test_median_search_gathers_no_column_in_one_task(spark, sf001):
    text = plan_text(census.run_census_medians(spark, sf001))
    assert "percentile" not in text and "collect" not in text
    assert "hashpartitioning(column_name#" in text and "BroadcastHashJoin" in text


def test_histogram_shuffles_counts_only(spark, sf001):
    text = plan_text(census.run_census_histograms(spark, sf001))
    assert text.count("Scan parquet") == 1 and "partial_count" in text.split("Exchange hashpartitioning")[-1]
