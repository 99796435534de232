-- Contract that prices each claim, by service date, BIN and network.
SELECT DISTINCT correlation_id,
       CASE WHEN claim_date_of_service < DATE '2025-06-12' THEN
                CASE bin_number WHEN '610415' THEN 'legacy_direct'
                                WHEN '017133' THEN 'legacy_marketplace' ELSE 'base' END
            WHEN bin_number = '017133' THEN 'finder'
            WHEN network_reimbursement_id IN ('INTPX', 'INTQR', '610415') THEN 'integrated'
            WHEN network_reimbursement_id = 'LEGACY7' THEN 'legacy rental'
            ELSE 'base' END AS contract_name
FROM claims WHERE fill_status = 'filled'
