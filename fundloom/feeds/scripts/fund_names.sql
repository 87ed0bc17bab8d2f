-- The name of every fund, for the messages on the custodians' statements.
SELECT code, nullif(name, '') AS fund_name FROM {ENV}_funds;
