"""Receivables by age, requirement texts and the contact directory against SQL."""

from __future__ import annotations

import pytest
from conftest import assert_matches_sql

from tallyspark.plans import compliance, contacts, ledger


@pytest.mark.parametrize("job,sql", [
    (ledger.run_receivables_aging, ledger.RECEIVABLES_AGING_SQL),
    (compliance.run_requirement_text_audit, compliance.REQUIREMENT_TEXT_AUDIT_SQL),
    (contacts.run_contact_directory, contacts.CONTACT_DIRECTORY_SQL),
])
def test_against_sql(spark, sf001, odd, job, sql):
    for folder in (sf001, odd):
        assert_matches_sql(job(spark, folder), folder, sql)
