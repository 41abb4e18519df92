-- Receivable aging's 23 declared columns, then the report day.
SELECT loan_id, customer_id, financing_type, source_of_fund, disbursement_date, due_date, dpd, loan_bucket,
       outstanding_principal_amount_customer, outstanding_principal_amount_funder_portion,
       outstanding_principal_amount_third_party_portion, outstanding_interest_amount_after_subsidy_customer,
       outstanding_interest_amount_after_subsidy_funder_portion,
       outstanding_interest_amount_after_subsidy_third_party_portion, outstanding_late_fee_customer,
       outstanding_late_fee_funder_portion, outstanding_late_fee_third_party_portion,
       accrued_interest_amount_before_subsidy, unearned_interest_amount_before_subsidy, accrued_subsidy_amount,
       deferred_subsidy_amount, is_written_off, channeling_agent_name, report_date
FROM receivable_aging
