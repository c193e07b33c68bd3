SELECT unnest(['sold', 'listing']) AS feed, file_month FROM calendar WHERE file_month <= '202606'
EXCEPT
SELECT feed, file_month FROM records
