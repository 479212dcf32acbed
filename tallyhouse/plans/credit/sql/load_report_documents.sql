SELECT file_path, account_id, pulled_at, score, score_blocks, score_blocks <> 1 AS score_warning,
    active_accounts, outstanding_balance
FROM reports
