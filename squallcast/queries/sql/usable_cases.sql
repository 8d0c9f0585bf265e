SELECT *, (probability >= 0.3::DOUBLE)::INT AS predicted
FROM backtests
WHERE outcome IN (0, 1) AND probability BETWEEN 0 AND 1
