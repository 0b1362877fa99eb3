-- uses: described_versions
SELECT id, recordtypeid, tipo_solicitacao
FROM described_versions
WHERE change_id IS NULL AND tipo_solicitacao = 'Evento'
