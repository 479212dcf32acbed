SELECT file_path, doc ->> '$.uuid' AS uuid, account_id,
    epoch_ms(created) AS created_at, epoch_ms(updated) AS updated_at, user_id,
    doc ->> '$.account.user.name.firstName' AS first_name,
    doc ->> '$.account.user.name.lastName' AS last_name,
    employment_status, bank_name, salary_amount,
    if(json_type(addresses) = 'ARRAY', json_array_length(addresses), NULL)::INT AS address_count
FROM (SELECT *, doc -> '$.account.user.addressHistory' AS addresses FROM accounts)
