-- Once both streams are read, the running metrics equal those of a batch run.
SELECT * FROM {{rfm_base}}
