-- Billed price basis name from the response code.
SELECT DISTINCT correlation_id,
       CASE basis_of_reimbursement_determination_resp
            WHEN '03' THEN 'AWP' WHEN '04' THEN 'UNC' WHEN '07' THEN 'MAC'
            WHEN '13' THEN 'WAC' WHEN '20' THEN 'NADAC' END AS basis
FROM claims WHERE fill_status = 'filled'
