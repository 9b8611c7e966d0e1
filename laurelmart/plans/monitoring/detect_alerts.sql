-- uses: timed_events
WITH candidates AS (
    SELECT 'ERROR' AS alert_type,
           CASE step WHEN 'extract' THEN 'Error en la API'
                     WHEN 'transform' THEN 'Error con los DFs'
                     WHEN 'read_id' THEN 'Error al leer de la BD'
                     WHEN 'load' THEN 'Error al cargar en la BD' END AS title,
           *
    FROM timed_events WHERE failed
    UNION ALL
    SELECT 'TIMEOUT',
           CASE WHEN step = 'extract' AND run_mode = 'refresh' THEN 'Timeout superado en API'
                WHEN step = 'load' THEN 'Timeout superado en BD' END,
           *
    FROM timed_events WHERE succeeded AND elapsed_s > 0.5
    UNION ALL
    SELECT 'AVISO',
           CASE WHEN run_mode = 'rebuild' THEN 'REGENERAR_FACTICA activo'
                WHEN run_mode = 'refresh' AND succeeded THEN 'Actualizacion de Jugador' END,
           *
    FROM timed_events WHERE step = 'extract'
)
SELECT event_id, alert_type, title, run_id, step, started, elapsed_s FROM candidates WHERE title IS NOT NULL
