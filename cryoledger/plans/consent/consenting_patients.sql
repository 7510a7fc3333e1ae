SELECT pid FROM {{consent_history}} WHERE valid_to IS NULL AND consent = 'Yes'
