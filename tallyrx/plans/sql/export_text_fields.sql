-- Identifiers and amounts rendered as recipients expect them.
SELECT DISTINCT correlation_id,
       coalesce(bin_number, '') || coalesce(process_control_number, '') || coalesce(group_id, '') AS routing_key,
       lpad(CAST(product_id AS VARCHAR), 11, '0') AS ndc_text,
       strftime(claim_date_of_service, '%m/%d/%Y') AS service_date_text,
       format('{:,.2f}', CAST(-coalesce(total_paid_response, 0) AS DECIMAL(18,0)) / 100) AS fee_text,
       'Q' || CAST(quarter(claim_date_of_service) AS VARCHAR) || strftime(claim_date_of_service, '%y') AS quarter_label
FROM claims WHERE fill_status = 'filled'
