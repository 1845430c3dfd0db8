SELECT finding, finding_rows FROM run_all_audits
