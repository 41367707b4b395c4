SELECT unnest(['BP', 'DRE', 'DFC']) AS statement
