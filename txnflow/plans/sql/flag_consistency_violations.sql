SELECT transaction_id, is_fraud, is_flagged_fraud FROM ({staged}) WHERE is_flagged_fraud AND NOT is_fraud
