"""Generate small test extracts with far more data quality issues than production data.

All data is synthetic, including the names, phone numbers, email addresses and deliberately
malformed timestamps, numbers and JSON. Values have low cardinality, so ties, duplicates, orphaned
foreign keys and parent cycles are common. Each foreign key is skewed, with one hot key accounting
for about a third of the rows.
"""

import json
import random
from collections.abc import Callable
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from chargelake import rules
from chargelake.sources.schemas import EXTRACT_SCHEMAS, INCREMENTAL_FILES
from tests.support import get_sample_dir

UNPARSEABLE_TIMESTAMPS = [
    "",
    "n/d",
    "2023-02-30",
    "2024",
    "2024-1-5",
    "2025-08-01 10:00:00",
    "2025-08-01T10:00:00Z",
    " 2025-08-01",
    "2025-08-01\n",
    "2025-08-01T24:00:00.000+0000",
    "2025-13-01T00:00:00.000+0000",
    "2025-08-01T10:00:00.000+01:00",
    "9999-99-99",
]
NUMERIC_STRINGS = [
    "22",
    " 7.4 ",
    "+1e2",
    ".5",
    "5.",
    "-0.25",
    "7,4",
    "22 kW",
    "1d",
    "NaN",
    "\t3",
    "",
    None,
]
STATUSES = [
    *rules.OWNER_ASSIGNED_STATUSES,
    "RESOLVIDO",
    "AGENDADO",
    "PENDENTE",
    "fechado",
    "",
    None,
]
STATION_IDS = [
    "QZVA-BCD-01234",
    "ÇQZÃ-B_C-00002",
    "qzva-bcd-01234",
    "ES*BCDE01234*1",
    "ES*BCDE01234",
    "QZV²-BCD-٠١٢٣٤",
    "WXYZ-ABC-99999",
]
DISTRICTS = [
    " ÉVORA ",
    "Araba/Álava",
    "Coruña, A",
    "Castelo\u00a0 Branco",
    "Setu\u0301bal",
    "Lisbao",
    "Porto/",
    "leõ",
    "bela",
    "Zona n.º 3",
    "Fāro\t",
    "fa😀o",
    "",
    None,
]
SYMPTOMS = [
    "Cabo preso e danificado",
    "OUT-OF-ORDER",
    "out2of3order",
    "carregamento offline",
    "nao rearma",
    "NÃO REARMA",
    "Na\u0303o inicia",
    "Ecrã danificado",
    "Sem comunicação",
    "",
]
# Dates near the boundaries of the periods used by the jobs.
HIGH_VOLUME_DATES = [
    "2018-04-14",
    "2024-01-01",
    "2025-07-01",
    "2025-07-31",
    "2025-12-31",
    "2026-03-01",
    "2026-07-01",
]
MALFORMED_BODIES = [
    None,
    "",
    " ",
    "null",
    "[]",
    "7",
    '"text"',
    "<html>",
    '{"error": "session_ended"}',
    '{"totalSize": 0, "records": []} x',
    '{"totalSize": 0, "records": []}{}',
    "{}]",
    "1, 2",
    '{"totalSize": 0.0, "records": []}',
    '{"totalSize": "0", "records": []}',
    '{"totalSize": 0, "records": {}}',
    '{"totalSize": true, "records": [{}]}',
    '{"totalSize": 2, "records": [{}]}',
    '{"totalSize": -1, "records": []}',
    "{'totalSize': 0, 'records': []}",
    '[{"totalSize": 0, "records": []}]',
    '{"totalsize": 0, "records": []}',
    ' \n{"records": [], "totalSize": 0}\n',
    '{"totalSize": 1, "records": [{}]}',
]
WATERMARK = datetime(2026, 5, 31, 12, tzinfo=timezone.utc)
# Row counts by ID prefix: assets (A), cases (C), accounts (K), technical controls (T),
# equipment (E), plugs (P) and constructions (O).
ROW_COUNTS = {"A": 70, "C": 900, "K": 40, "T": 150, "E": 560, "P": 600, "O": 30}


def write_extracts(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all extracts with the sample schemas; omitted tables are empty, omitted fields null."""
    for name in (*EXTRACT_SCHEMAS, *INCREMENTAL_FILES.values()):
        schema = pq.read_schema(f"{get_sample_dir('sf0.001')}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


class DirtyExtractGenerator(random.Random):
    """Seeded random row generator for all extracts."""

    def tables(self) -> dict[str, list[dict]]:
        """Return generated rows keyed by extract name."""
        cases = [self.case(n) for n in range(ROW_COUNTS["C"])]
        initial_extracts = {
            "assets": [self.asset(n) for n in range(ROW_COUNTS["A"])],
            "service_cases": cases,
            "case_changes": self.changes(cases),
            "accounts": [self.account(n) for n in range(ROW_COUNTS["K"])],
            "technical_controls": [self.control(n) for n in range(ROW_COUNTS["T"])],
            "equipment": [self.device(n) for n in range(ROW_COUNTS["E"])],
            "plugs": [self.plug(n) for n in range(ROW_COUNTS["P"])],
            "constructions": [self.construction(n) for n in range(ROW_COUNTS["O"])],
            "asset_lines": [
                {"ativo__c": self.link("A"), "construction__c": self.link("O")}
                for _ in range(70)
            ],
            "operational_controls": [self.milestones() for _ in range(70)],
            "api_responses": [self.response(n) for n in range(110)],
            "crm_labels": self.labels(),
        }
        row_factories = (self.asset, self.control, self.device, self.plug)
        return initial_extracts | {
            file_name: self.second_extract(initial_extracts[name], row_factory)
            for (name, file_name), row_factory in zip(
                INCREMENTAL_FILES.items(), row_factories
            )
        }

    def second_extract(
        self, rows: list[dict], row_factory: Callable[[int], dict]
    ) -> list[dict]:
        retained_rows = [
            self.one(row, row_factory(index))
            for index, row in enumerate(rows)
            if index % 19 != 18
        ]
        return [*retained_rows, row_factory(len(rows)), row_factory(len(rows) + 1)]

    def one(self, *options: object) -> object:
        return self.choice(options)

    def mostly(self, default: object, *alternatives: object) -> object:
        return default if self.random() < 0.85 else self.choice(alternatives)

    @staticmethod
    def record_id(prefix: str, index: int) -> str:
        return f"{prefix}{'aZ'[index % 2]}{index:016d}"

    def link(self, prefix: str) -> str | None:
        index = 0 if self.random() < 1 / 3 else self.randrange(ROW_COUNTS[prefix] + 2)
        return self.mostly(
            self.record_id(prefix, index), None, None, "", f"{prefix}z{1:016d}"
        )

    def label(self) -> str | None:
        return self.mostly(f"L{self.randrange(16)}", None)

    def spelled(self, timestamp: datetime) -> str:
        tz = timezone(timedelta(minutes=self.one(0, 0, 60, -330, 840)))
        return timestamp.astimezone(tz).strftime("%Y-%m-%dT%H:%M:%S.000%z")

    def time(self) -> str | None:
        day = datetime.fromisoformat(self.choice(HIGH_VOLUME_DATES)).replace(
            tzinfo=timezone.utc
        )
        timestamp = day + timedelta(
            hours=6 * self.randint(-9, 9), seconds=self.one(0, 0, -1, 1)
        )
        formatted = self.mostly(self.spelled(timestamp), f"{timestamp:%Y-%m-%d}")
        return self.mostly(formatted, None, self.choice(UNPARSEABLE_TIMESTAMPS))

    def modified(self, min_offset: int = -9, max_offset: int = 0) -> str:
        timestamp = WATERMARK + timedelta(
            hours=3 * self.randint(min_offset, max_offset)
        )
        return self.mostly(
            self.spelled(timestamp),
            f"{timestamp:%Y-%m-%d}",
            self.choice(UNPARSEABLE_TIMESTAMPS),
        )

    def amount(self) -> float | None:
        return self.one(None, 0.0, -20.5, 100.0, round(self.uniform(0, 900), 2))

    def position(self) -> dict | None:
        clustered_point = (38.7 + self.uniform(0, 0.004), -9.1 + self.uniform(0, 0.005))
        edge_cases = [
            (0.0, 0.0),
            (91.0, 1.0),
            (None, 2.0),
            (1.0, None),
            (0.0, 180.0),
            (0.0, -179.9999),
        ]
        latitude, longitude = self.mostly(
            clustered_point, *edge_cases, (90.0, self.uniform(-180, 180))
        )
        return self.mostly({"latitude": latitude, "longitude": longitude}, None)

    def mention(self) -> str:
        return " x".join(self.sample([*STATION_IDS, "Posto", "ABC-DEF-12345"], 2))

    def asset(self, index: int) -> dict:
        in_scope = index < 2 or self.random() < 0.85
        return {
            "id": self.record_id("A", index),
            "name": self.mention(),
            "tipo__c": (
                "Posto de carregamento"
                if in_scope
                else self.one("posto de carregamento", None)
            ),
            "productfamily": "Mobilidade Inteligente",
            "country__c": self.one("pt_PT", "es_ES"),
            **{
                key: self.link("K")
                for key in ("accountid", "installator_pse__c", "om_pse__c")
            },
            **{
                key: self.label()
                for key in ("asset_manager__c", "district__c", "product2id")
            },
            **{
                key: self.amount()
                for key in ("contract_serv_value__c", "cost_om_expected__c")
            },
            "description": self.one("", "  ", "\t", "None", None),
            "installdate": self.time(),
            "lastmodifieddate": self.modified(),
        }

    def case(self, index: int) -> dict:
        date_columns = [
            name for name in EXTRACT_SCHEMAS["service_cases"].names if "dat" in name
        ]
        adjacent_ids = (
            self.record_id("C", index + offset) for offset in (-1, -1, -1, 1)
        )
        return {
            "id": self.record_id("C", index),
            "casenumber": str(index),
            "assetid": self.link("A"),
            "parentid": (
                self.mostly(
                    self.one(None, self.link("C"), self.link("C")), *adjacent_ids
                )
                if index % 97
                else self.one(None, self.record_id("C", index))
            ),
            "accountid": self.link("K"),
            "external_service_provider__c": self.link("K"),
            "recordtypeid": self.mostly(self.one("L0", "L1"), "L2", "L3", None),
            "type": self.one("PEDIDO_OPERACAO", "PEDIDO_OPERACAO", "AVARIA", None),
            "status": self.choice(STATUSES),
            "origin": self.one("Telefone", "Email", "email", None),
            "priority": self.one("Urgente", "Baixa", None),
            "ownerid": self.label() or "L99",
            "technical_contact_pse__c": self.label(),
            "symptom__c": self.one("L0", self.label()),
            "incident_reason__c": self.label(),
            "subject": self.one(self.mention(), None),
            "descricao_do_problema__c": self.one(
                *SYMPTOMS, "linha\n" * 900 + "offline 📷", None
            ),
            "tipo_de_pedido_de_operacao__c": self.one("Preventiva", "Corretiva", None),
            "custo__c": self.amount(),
            "valor__c": self.amount(),
            "intervention_duration__c": self.choice(NUMERIC_STRINGS),
            **{name: self.time() for name in date_columns},
            "lastmodifieddate": self.modified(),
        }

    def changes(self, cases: list[dict]) -> list[dict]:
        rows = []
        for change_id in self.sample(range(1, 900), 400):
            index = (
                1
                if self.random() < 1 / 3
                else self.randrange(0, ROW_COUNTS["C"] + 60, 3)
            )
            new_case = self.case(index)
            base_case = cases[index] if index < len(cases) else new_case
            updated_case = {
                name: self.mostly(value, new_case[name])
                for name, value in base_case.items()
            }
            updated_case["parentid"] = self.mostly(
                updated_case["parentid"], self.record_id("C", 1)
            )
            updated_case["createddate"] = self.one(
                updated_case["createddate"], self.time()
            )
            batch_no = self.one(1, 2, 3, 5)
            cdc_metadata = {
                "change_id": change_id,
                "batch_no": batch_no,
                "extracted_at": WATERMARK
                + timedelta(days=2 * batch_no, microseconds=self.one(0, 7)),
                "lastmodifieddate": self.modified(16 * batch_no - 28, 16 * batch_no),
            }
            rows += [updated_case | cdc_metadata] * self.mostly(1, 2)
        return rows

    def account(self, index: int) -> dict:
        name = self.one(
            "Água Azul, S.A.",
            "AGUA AZUL, SA",
            " água azul, s.a ",
            "Ág😀a Azul",
            "a",
            "",
        )
        return {
            "id": self.record_id("K", index),
            "name": name + self.one("", "", "x", "é"),
            "nipc__c": self.one(
                str(self.randrange(60)), f" {self.randrange(60)}", " ", None
            ),
            "phone": self.one(
                f"({self.randrange(40)}) 0-0", "No-ne", "nan", " -", "+1\u00a02", None
            ),
            "email__c": self.one(f"Geral@{self.randrange(40)}.example ", "7", "", None),
            "cae__c": self.label(),
            "ownerid": "L0",
            "distrito__c": self.choice(DISTRICTS),
            "postal_code__c": self.one(
                "0000-001", "0000-001", "0000-002", " ", "", None
            ),
            "lastmodifieddate": self.modified(),
        }

    def stamps(self) -> dict:
        return {
            name: self.modified()
            for name in ("createddate", "lastmodifieddate", "systemmodstamp")
        }

    def control(self, index: int) -> dict:
        return {
            "id": self.record_id("T", index),
            "name": f"CT-{index}",
            "asset__c": self.link("A") if index else self.record_id("A", 1),
            "construction__c": self.link("O"),
            "source__c": self.one("GA", "ga", "Obra", None) if index else "GA",
            "number_of_charging_stations__c": self.one(1.0, 2.0, None),
            "localizacao__c": self.position(),
            "installation_type__c": self.one("", "Parque", None),
            "isdeleted": False,
            **self.stamps(),
        }

    def device(self, index: int) -> dict:
        coordinates = self.one(self.position(), None) or {}
        return {
            "id": self.record_id("E", index),
            "name": f"EQ-{index}",
            "controlo_tecnico__c": self.link("T"),
            "equipment_type__c": self.mostly("Charging_Post", "Router", None),
            "id_mobi_e__c": self.one(*STATION_IDS[:4], "", None, None),
            "brand_and_model_name__c": self.one("Modelo É", " modelo é", "Outro", None),
            "serial_number__c": self.one(str(self.randrange(99)), "", None),
            "potencia_kw__c": self.choice(NUMERIC_STRINGS),
            "n_plugs__c": self.one(2.0, None),
            "warranty_years__c": self.one(0.0, 0.5, 2.0, 8.0, 8.0, None),
            "location__latitude__s": coordinates.get("latitude"),
            "location__longitude__s": coordinates.get("longitude"),
            "location__c": self.position(),
            **self.stamps(),
        }

    def plug(self, index: int) -> dict:
        return {
            "id": self.record_id("P", index),
            "equipment__c": self.link("E"),
            **{
                key: self.one("1", "2", "", None)
                for key in ("name", "plug_id__c", "point_id__c")
            },
            "current_type__c": self.one("AC", "ac", None),
            "power_kw__c": self.one(7.4, 22.0, None),
            **self.stamps(),
        }

    def construction(self, index: int) -> dict:
        return {
            "id": self.record_id("O", index),
            "name": f"OB-{index}",
            "stage__c": self.one("Concluída", None),
            "product2__c": self.one("L0", "L1", None),
            "country__c": self.mostly("pt_PT", "es_ES", None),
        }

    def milestones(self) -> dict:
        return {
            "construction__c": self.link("O"),
            "changeover_date_asset_management__c": self.one(
                self.time(), "2025-07-01", None
            ),
            "installation_power_date__c": self.time(),
        }

    def record(self, object_name: str) -> dict:
        if object_name == "Plug__c":
            fields = {
                "Id": self.link("P"),
                "Equipment__c": self.link("E"),
                "Plug_ID__c": self.one("1", "2", "", None),
                "Point_ID__c": self.one('"Power_kW__c": 1,', "ponto é", None),
                "Power_kW__c": self.one(22, 7.4, None),
                "Name": "Tomada",
                "Connector_Type__c": "Tipo 2",
                "Component_Type__c": None,
            }
        else:
            fields = {
                "Id": self.link("E"),
                "ID_Mobi_E__c": self.one(*STATION_IDS, "None", None),
                "Potencia_kW__c": self.one(
                    22, 22.0, 7.4, "None", "nan", *NUMERIC_STRINGS
                ),
                "Exist_Serial_Number__c": self.one(True, False, 1, "Não", None),
                "N_Plugs__c": self.one(2, 2.0, None),
                "Warranty_years__c": self.one(2.5, None),
                "Location__c": self.position(),
                "Accessibility__c": self.one([], ["Público", None], None),
            }
        fields |= {"attributes": {"type": object_name}, "LastModifiedDate": self.time()}
        return dict(
            self.sample(sorted(fields.items()), len(fields) - self.one(0, 0, 2))
        )

    def response(self, index: int) -> dict:
        object_name = self.one("Equipment__c", "Plug__c")
        records = [self.record(object_name) for _ in range(self.randrange(6))]
        json_options = {
            "indent": self.one(None, 1),
            "ensure_ascii": self.one(True, False),
        }
        body = json.dumps(
            {"totalSize": len(records), "records": records}, **json_options
        )
        if index < len(MALFORMED_BODIES):
            body = MALFORMED_BODIES[index]
        return {
            "response_id": 7 * index,
            "fetched_at": WATERMARK + timedelta(seconds=self.uniform(0, 1e6)),
            "object_name": object_name,
            "body": (
                body[:-1]
                if index % 11 == 10 and index >= len(MALFORMED_BODIES)
                else body
            ),
        }

    def labels(self) -> list[dict]:
        names_by_object = {
            "Distrito__c": DISTRICTS,
            "Symptom_Catalog__c": SYMPTOMS,
            "RecordType": ["Evento", "Evento", "evento", "Evento"],
        }
        rows = [
            (f"L{n}", object_name, name)
            for object_name in names_by_object
            for n, name in enumerate(names_by_object[object_name])
        ]
        rows += [
            ("L3", "RecordType", "Alarme"),
            ("L0", "RecordType", None),
            (None, "RecordType", "Evento"),
        ]
        for object_name in (
            "User",
            "Group",
            "Contact",
            "Incident_Catalog__c",
            "CAE__c",
            "Product2",
        ):
            for n in range(14):
                rows.append(
                    (
                        self.label(),
                        object_name,
                        self.mostly(f"{object_name} {n}", "NA", "", None),
                    )
                )
        return [
            dict(zip(("id", "object_name", "name"), row)) for row in rows + rows[::5]
        ]
